"""Suggested repairs for lines and files rejected during ingestion.

Ingestion stays strict because an incorrect repair would silently corrupt the ledger. Suggestions
are kept separate for manual review.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pursewatch.functions import dates, money
from pursewatch.operators import ingest
from pursewatch.primitives.grouping import aggregate

# Maximum edit distance between matching headers, as a fraction of the longer header's length.
MAX_HEADER_EDIT_RATIO = 0.5


def repair_rejected_payments(lines: DataFrame) -> DataFrame:
    """Reparse rejected lines with fallback formats and return the valid payments.

    Each row has the standard columns, its ``path`` and ``record_no``, and the ``date_notation`` and
    ``amount_notation`` used to parse it. Other currencies and corrupt characters are not repaired.
    """
    parsed_date = _first_parsed_value(
        {
            "standard": F.col("date"),
            "iso": dates.parse_iso("date_text"),
            "month_name": dates.parse_month_name("date_text"),
            "month_first": dates.parse_month_first("date_text"),
            "serial": dates.parse_serial("date_text"),
        }
    )
    parsed_amount = _first_parsed_value(
        {"standard": F.col("amount"), "credit": money.parse_credit("amount_text")}
    )
    reparsed_lines = (
        lines.filter(ingest.REJECTED_CONDITION)
        .withColumns({"date": parsed_date, "amount": parsed_amount})
        .selectExpr(
            "* EXCEPT (date, amount, month)",
            "date.value AS date",
            "amount.value AS amount",
            "date_format(date.value, 'yyyy-MM') AS month",
            "date.notation AS date_notation",
            "amount.notation AS amount_notation",
        )
    )
    return ingest.get_valid_payments(
        reparsed_lines, "path", "record_no", "date_notation", "amount_notation"
    )


def find_renamed_headers(inbox: DataFrame, layouts: DataFrame) -> DataFrame:
    """Match each missing ``expected`` header to the one ``found`` in its place, per department.

    The match is the unexpected header with the lowest normalised edit distance, ignoring case and
    surrounding spaces. Above ``MAX_HEADER_EDIT_RATIO``, it is accepted only if the file has exactly
    one missing and one unexpected header.
    """
    expected_expr = "lower(trim(expected))"
    actual_expr = "lower(trim(name))"
    edit_ratio_expr = f"levenshtein({expected_expr}, {actual_expr}) / greatest(length({expected_expr}), length({actual_expr}), 1)"
    header_matches = (
        ingest.read_file_headers(inbox, layouts)
        .selectExpr(
            "*",
            "array_except(required, header) AS lacking",
            "array_except(header, array_append(required, '')) AS unexpected",
        )
        .selectExpr("*", "explode(lacking) AS expected")
        .selectExpr(
            "*",
            f"array_min(transform(unexpected, name -> ({edit_ratio_expr} AS retyped, name))) AS best",
        )
        .filter(
            f"best.retyped <= {MAX_HEADER_EDIT_RATIO} OR size(lacking) = 1 AND size(unexpected) = 1"
        )
        .selectExpr("*", "best.name AS found")
    )
    return aggregate(
        header_matches,
        ["department", "expected", "found"],
        files="count(*)",
        first_seen="date(min(delivered_at))",
        last_seen="date(max(delivered_at))",
        example_path="min(path)",
    )


def _first_parsed_value(values_by_notation: Mapping[str, Column]) -> Column:
    """Return a struct of the first non-null ``value`` and the name of its ``notation``."""
    return F.coalesce(
        *(
            F.when(
                value.isNotNull(),
                F.struct(value.alias("value"), F.lit(name).alias("notation")),
            )
            for name, value in values_by_notation.items()
        )
    )
