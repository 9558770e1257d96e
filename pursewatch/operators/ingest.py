"""Load publishers' CSV files with differing layouts into a single payments table.

An *inbox* has one row per delivered file: ``path``, ``delivered_at``, ``content`` and
``size_bytes``. Only very large files read from a directory tree are split into chunks, each with
its record offset (``records_before``) and the file's maximum cells per record (``widest``).
``load_lines`` parses an inbox once; the payments, audit and rejected records derive from its lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.dates import parse_day_first
from pursewatch.functions.money import parse_amount
from pursewatch.functions.text import clean_label, clean_supplier
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.sizing import repartition_if_small
from pursewatch.schemas import LAYOUT_FIELDS, STANDARD_COLUMNS
from pursewatch.sources.csv_blocks import CHUNK_BYTES, read_blocks, read_headers

# Columns that hold a line's raw text; drop them before storing lines.
RAW_COLUMNS = ("header", "cells", "date_text", "amount_text")

# SQL predicates for valid payments and rejected records.
VALID_CONDITION = "(date IS NOT NULL AND amount IS NOT NULL)"
REJECTED_CONDITION = f"(record_no IS NOT NULL AND NOT {VALID_CONDITION})"

# Grouping key and SQL count expressions for the per-file audit.
AUDIT_KEY = ("path", "department", "status", "missing_headers")
AUDIT_COUNTS = {
    "kept": f"count_if({VALID_CONDITION})",
    "dropped": f"count_if({REJECTED_CONDITION})",
}

_SOURCE_FIELDS = tuple(field for field in LAYOUT_FIELDS if field != "department")
_MISSING_HEADERS_SQL = "array_join(sort_array(array_except(required, header)), '|')"
_FILE_STATUS_SQL = """CASE
    WHEN required IS NULL THEN 'unknown_department'
    WHEN size(header) = 0 THEN 'empty'
    WHEN widest > size(header) THEN 'malformed'
    WHEN size(array_except(required, header)) > 0 THEN 'missing_headers'
    ELSE 'loaded' END"""


def select_csv_files(inbox: DataFrame) -> DataFrame:
    """Select the inbox's ``*.csv`` files and add ``department`` (parent folder) and base name."""
    return inbox.filter("endswith(path, '.csv')").selectExpr(
        "*",
        "try_element_at(split(path, '/'), -2) AS department",
        "substring_index(path, '/', -1) AS source_file",
    )


def with_layout(files: DataFrame, layouts: DataFrame, how: str = "left") -> DataFrame:
    """Add each department's header mapping (``layout``) and its list of ``required`` headers.

    A layout without a description column falls back to the expense type.
    """
    headers = {field: f"{field}_header" for field in LAYOUT_FIELDS}
    required_sql = (
        f"array_distinct(array_compact(array({', '.join(headers.values())})))"
    )
    headers["description"] = "coalesce(description_header, expense_type_header)"
    layout_sql = ", ".join(f"{headers[field]} AS {field}" for field in _SOURCE_FIELDS)
    layout_lookup = layouts.selectExpr(
        "department", f"struct({layout_sql}) AS layout", f"{required_sql} AS required"
    )
    return join_lookup(files, layout_lookup, ["department"], how)


def discover_files(inbox: DataFrame, layouts: DataFrame) -> DataFrame:
    """List each CSV file with its department and whether that department has a layout."""
    files = select_csv_files(inbox).filter("records_before = 0").drop("content")
    return with_layout(files, layouts).selectExpr(
        "path",
        "department",
        "source_file",
        "required IS NOT NULL AS known",
        "size_bytes",
    )


def read_file_headers(inbox: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return files from known departments with their ``header`` and ``required`` header names."""
    return read_headers(
        with_layout(
            select_csv_files(inbox).filter("records_before = 0"), layouts, "inner"
        )
    )


def check_headers(inbox: DataFrame, layouts: DataFrame) -> DataFrame:
    """Report missing required headers and the extra column count per file of a known department.

    Names must match exactly, including case and surrounding whitespace. Column order is ignored.
    """
    return read_file_headers(inbox, layouts).selectExpr(
        "path",
        "department",
        "size(array_except(required, header)) = 0 AS accepted",
        f"{_MISSING_HEADERS_SQL} AS missing",
        "size(filter(header, name -> NOT array_contains(required, name))) AS extra_columns",
    )


def load_lines(
    inbox: DataFrame,
    layouts: DataFrame,
    encoding: str = "utf-8",
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Parse the inbox into one row per data record of each loaded file.

    A file with no loaded records yields a single row with a null ``record_no``. Each line has its
    file's ``path``, ``delivered_at``, ``status`` and ``missing_headers``, the twelve standard
    columns (``date`` and ``amount`` are null if unparseable) and the ``RAW_COLUMNS``. Cells are
    mapped using their own file's header; for duplicate names, the first column is used. The
    department comes from the file's folder, never from its department column. Files from unknown
    departments are not parsed.
    """
    positions = ", ".join(
        f"int(array_position(header, layout.{field})) - 1 AS {field}"
        for field in _SOURCE_FIELDS
    )
    files = with_layout(repartition_if_small(select_csv_files(inbox)), layouts)
    known_content = F.expr("IF(required IS NULL, NULL, content)")
    blocks = read_blocks(
        files.withColumn("content", known_content), encoding, piece_bytes
    )
    records = (
        blocks.selectExpr(
            "*", f"{_FILE_STATUS_SQL} AS status", f"struct({positions}) AS column_of"
        )
        .filter("records_before = 0 OR status = 'loaded'")
        .selectExpr(
            "*",
            "posexplode_outer(IF(status = 'loaded', records, NULL)) AS (place, cells)",
        )
        .selectExpr(
            "path",
            "delivered_at",
            "status",
            f"IF(status = 'missing_headers', {_MISSING_HEADERS_SQL}, '') AS missing_headers",
            "records_before + place + 1 AS record_no",
            "department",
            "source_file",
            "header",
            "cells",
            *(
                f"coalesce(get(cells, column_of.{name}), '') AS {name}"
                for name in _SOURCE_FIELDS
            ),
        )
        .withColumnsRenamed({"date": "date_text", "amount": "amount_text"})
    )
    return records.withColumns(
        {
            "date": parse_day_first("date_text"),
            "amount": parse_amount("amount_text"),
            "expense_type": clean_label("expense_type"),
            "supplier": clean_supplier("supplier"),
            "description": clean_label("description"),
        }
    ).withColumn("month", F.date_format("date", "yyyy-MM"))


def get_valid_payments(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return lines with a valid date and amount, including refunds, zeros and duplicates."""
    return lines.filter(VALID_CONDITION).selectExpr(*STANDARD_COLUMNS, *extra_columns)


def get_rejected_records(lines: DataFrame) -> DataFrame:
    """Return rejected lines with their record number, rejection reason and raw cells."""
    return lines.filter(REJECTED_CONDITION).selectExpr(
        "path",
        "record_no",
        "date_text",
        "amount_text",
        """CASE WHEN amount IS NOT NULL THEN 'bad_date'
                WHEN date IS NOT NULL THEN 'bad_amount'
                ELSE 'bad_date_and_amount' END AS reason""",
        "header",
        "cells",
    )


def audit(lines: DataFrame) -> DataFrame:
    """Summarise each file's status, valid and rejected record counts, and net valid amount."""
    spend_sql = "coalesce(sum(IF(date IS NULL, NULL, amount)), 0)"
    return aggregate(lines, AUDIT_KEY, **AUDIT_COUNTS, spend=spend_sql)


def build_full_audit(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Build the audit, marking files in ``paths`` that produced no lines as 'unreadable'."""
    return add_unreadable_files(audit(lines), paths)


def add_unreadable_files(audit_df: DataFrame, paths: DataFrame) -> DataFrame:
    """Add an 'unreadable' row for each file in ``paths`` that is missing from the audit."""
    files = select_csv_files(paths).selectExpr("path", "department AS folder")
    return (
        audit_df.join(files, "path", "full")
        .withColumn("department", F.coalesce("department", "folder"))
        .drop("folder")
        .fillna({"status": "unreadable", "missing_headers": ""})
        .fillna(0)
    )


def standardise_payments(
    inbox: DataFrame, layouts: DataFrame, encoding: str = "utf-8"
) -> DataFrame:
    """Return the inbox's payments in the twelve standard columns; empty if nothing loads."""
    return get_valid_payments(load_lines(inbox, layouts, encoding))
