"""Tests for repairing rejected lines and files. The malformed values are synthetic."""

from datetime import date

import pytest

from pursewatch.operators import ingest, repairs
from pursewatch.rules import RuleBook
from tests.builders import HEADER, csv_bytes, inbox, line, rows


@pytest.fixture(scope="module")
def layouts(spark):
    return RuleBook.built_in(spark).layouts


def run_repairs(spark, layouts_df, records):
    lines_df = ingest.load_lines(
        inbox(spark, {"HMRC/a.csv": csv_bytes(*records)}), layouts_df
    )
    return repairs.repair_rejected_payments(lines_df)


def test_parses_only_valid_dates_in_alternative_formats(spark, layouts):
    repairable_dates = ["2025-02-13", "13-FEB-25", "02/13/2025", "45701"]
    other_dates = [
        "01/02/2025",
        "31/02/2025",
        "30-Feb-25",
        "1-Foo-25",
        "2025-02",
        "4570",
        "",
    ]
    repaired_df = run_repairs(
        spark, layouts, [line(paid=text) for text in repairable_dates + other_dates]
    )
    assert rows(repaired_df, "record_no", "date", "month", "date_notation") == [
        (record_no, date(2025, 2, 13), "2025-02", notation)
        for record_no, notation in enumerate(
            ["iso", "month_name", "month_first", "serial"], start=1
        )
    ]


def test_parses_credits_as_negative_and_skips_other_malformed_values(spark, layouts):
    raw_amounts = [
        "(£1,200.50)",
        " 7 CR ",
        "(-5)",
        "€5",
        "\N{REPLACEMENT CHARACTER}5",
        "CR",
        "(5",
    ]
    repaired_df = run_repairs(
        spark, layouts, [*map(line, raw_amounts), line("(5)", paid="never")]
    )
    assert rows(repaired_df, "amount", "amount_notation") == [
        (-1200.5, "credit"),
        (-7, "credit"),
    ]


def test_matches_missing_headers_to_renamed_headers(spark, layouts):
    def build_csv(*extra_headers, **renames):
        return csv_bytes(
            header=[*(renames.get(name, name) for name in HEADER), *extra_headers]
        )

    files = {
        "HMRC/a.csv": build_csv("Notes", Supplier="Supplier Name", Date=" DATE"),
        "HMRC/b.csv": build_csv(Supplier="Supplier Name"),
        "HMRC/c.csv": build_csv("", Amount="Value"),
        "HMRC/unclear.csv": build_csv("Notes", Amount="Value"),
        "HMRC/fine.csv": build_csv("Notes"),
        "HMRC/empty.csv": b"",
    }
    renamed_headers_df = repairs.find_renamed_headers(inbox(spark, files), layouts)
    assert rows(renamed_headers_df, "expected", "found", "files") == [
        ("Amount", "Value", 1),
        ("Date", " DATE", 1),
        ("Supplier", "Supplier Name", 2),
    ]
