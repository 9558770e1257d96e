"""Text cleaning and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's default trim only removes spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# Body of a regex character class matching any Unicode letter or digit.
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def sql_string_literal(text: str) -> str:
    """Return a SQL literal for an arbitrary string, hex-encoded so it needs no escaping."""
    return f"string(X'{text.encode().hex()}')"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_label(text: Column | str) -> Column:
    """Trim a label and remove its first '#', which finance systems emit for a blank code."""
    return F.regexp_replace(strip(text), "^([^#]*+)#", "$1")


def clean_supplier(text: Column | str) -> Column:
    """Trim and uppercase a supplier name, preserving internal spaces and punctuation."""
    return F.upper(strip(text))


def fold_case(text: Column | str) -> Column:
    """Lowercase text and normalise Greek final sigma for case-insensitive comparison."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def payment_text() -> Column:
    """Concatenate a payment's expense type and description, skipping empty and duplicate values."""
    parts = "array_distinct(array(nullif(expense_type, ''), nullif(description, '')))"
    return F.expr(f"array_join({parts}, ' / ')")


def words(text: Column | str) -> Column:
    """Split text into an ordered array of alphanumeric tokens."""
    return F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTERS}]++"), 0)
