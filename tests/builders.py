"""Builders for small test tables. All names, payments and files are synthetic."""

import csv
import io
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pursewatch import schemas, uk_rules
from pursewatch.sources.tables import as_inbox, create_literal_table

TABLES = {
    "payments": schemas.PAYMENTS_SCHEMA,
    "spend_files": schemas.SPEND_FILES_SCHEMA,
    "category_reviews": schemas.REVIEWS_SCHEMA,
    "department_layouts": schemas.LAYOUTS_SCHEMA,
    "expense_type_rules": schemas.LOOKUP,
    "category_keywords": schemas.KEYWORDS_SCHEMA,
    "payment_thresholds": schemas.THRESHOLDS_SCHEMA,
    "rule_edits": schemas.RULE_EDITS_SCHEMA,
}
BASE_DATE = date(2024, 1, 1)
NOON = datetime(2025, 6, 1, 12)
HEADER = uk_rules.HEADERS["HMRC"]

RULE_TABLES = {
    "department_layouts": [
        (name, *headers) for name, headers in uk_rules.HEADERS.items()
    ],
    "expense_type_rules": [("HMRC", "Desks", "Administrative")],
    "category_keywords": [
        ("cloud", "IT", 1),
        ("legal", "Legal", 5),
        ("ink", "Administrative", 8),
    ],
    "payment_thresholds": [
        (name, Decimal(1000), BASE_DATE) for name in uk_rules.HEADERS
    ],
}


def payment(amount=100, day=0, **fields) -> dict:
    """Build a ledger row dated ``day`` days after ``BASE_DATE``."""
    payment_date = BASE_DATE + timedelta(days=day)
    return {
        "payment_id": None,
        "department": "HMRC",
        "entity": "Core",
        "expense_area": "Area",
        "transaction_number": "1",
        "date": payment_date,
        "amount": None if amount is None else Decimal(str(amount)),
        "expense_type": "Sundry",
        "supplier": "ALPHA",
        "description": "Misc",
        "postcode": "",
        "source_file": "old.csv",
        "month": f"{payment_date:%Y-%m}",
        "loaded_at": NOON,
        **fields,
    }


def assign_payment_ids(payments, first_id=1) -> list[tuple]:
    """Convert ledger rows to tuples, filling in missing payment IDs by position."""
    return [
        tuple({**row, "payment_id": row["payment_id"] or default_id}.values())
        for default_id, row in enumerate(payments, start=first_id)
    ]


def create_ledger_df(spark, payments) -> DataFrame:
    return create_literal_table(
        spark, assign_payment_ids(payments), schemas.PAYMENTS_SCHEMA
    )


def line(
    amount="100", paid="01/01/2024", supplier="Alpha", number="1", text="Misc"
) -> list[str]:
    """Build one CSV record with its fields in ``HEADER`` order."""
    return [
        "Family",
        "Core",
        paid,
        "Sundry",
        "Area",
        supplier,
        number,
        amount,
        text,
        "",
    ]


def csv_bytes(*records, header=HEADER, encoding="utf-8", ending="\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows([header, *records])
    return buffer.getvalue().encode(encoding)


def deliveries(files: dict[str, bytes]) -> list[tuple]:
    """Build inbox rows with arrival times one day apart, in input order."""
    return [
        (path, NOON + timedelta(days=day_offset), content)
        for day_offset, (path, content) in enumerate(files.items())
    ]


def inbox(spark, files: dict[str, bytes]) -> DataFrame:
    return as_inbox(
        create_literal_table(spark, deliveries(files), schemas.SPEND_FILES_SCHEMA)
    )


def write_files(root: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def append_rows(data_dir: Path, table_name: str, new_rows) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_path = data_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in new_rows]
    part_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)


def create_data_dir(data_dir: Path, **tables) -> str:
    """Create a data directory with the given tables; others default to ``RULE_TABLES`` or empty."""
    for table_name in TABLES:
        append_rows(data_dir, table_name, {**RULE_TABLES, **tables}.get(table_name, []))
    return str(data_dir)


def run_sql(data_dir, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in TABLES:
        table_path = Path(data_dir) / f"{table_name}.parquet"
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def sort_rows(records) -> list[tuple]:
    """Sort rows with nulls first, ignoring small floating-point differences."""

    def sort_key(value):
        return value is not None, (
            float(f"{value:.8g}") if isinstance(value, float) else value
        )

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal in any order, with a tolerance of 1e-12 for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and expected_value is not None:
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-12, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)
