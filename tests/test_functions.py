from datetime import date
from decimal import Decimal

from pursewatch.functions import dates, money, text
from pursewatch.sources.tables import create_literal_table


def applied(spark, column_fn, cases: dict, data_type="string") -> dict:
    df = create_literal_table(spark, [[value] for value in cases], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


def test_parse_amount_rounds_to_pennies_or_returns_null(spark):
    valid_cases = {
        "£1,234.50": "1234.50",
        "-£30,000.00": "-30000",
        '" £ 7 "': "7",
        "+.5": "0.50",
        "5.": "5",
        "1e3": "1000",
        "15E-3": "0.02",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "0" * 50 + "1": "1",
        "9999999999999999.994": "9999999999999999.99",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "-",
        "(100)",
        "NaN",
        "inf",
        "1 000",
        "\t1",
        "1\n",
        "1d",
        "0x10",
        "١٢",
        "1e",
        "9999999999999999.995",
        "1e16",
        "1e999999999",
        "1e99999999999",
    ]
    cases = {value: Decimal(amount) for value, amount in valid_cases.items()}
    cases |= dict.fromkeys(invalid_inputs)
    assert applied(spark, money.parse_amount, cases) == cases


def test_parse_day_first_accepts_only_valid_dates(spark):
    cases = {
        "01/02/2025": date(2025, 2, 1),
        "1/2/2025": date(2025, 2, 1),
        "29/02/2024": date(2024, 2, 29),
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "29/02/2025",
            "02/13/2025",
            "2025-02-01",
            "1/2/25",
            " 1/2/2025",
            "1/2/2025\n",
            "1/2/2025 10:00",
            "001/2/2025",
            "0/1/2025",
            "1/1/0000",
            "45689",
        ]
    )
    assert applied(spark, dates.parse_day_first, cases) == cases


def test_clean_label_trims_whitespace_then_removes_first_hash(spark):
    cases = {
        "#a#b": "a#b",
        "# x": " x",
        "#": "",
        "a\n#b#": "a\nb#",
        "\xa0\t x \x85": "x",
        "": "",
    }
    cases["\x1fkept"] = "\x1fkept"
    assert applied(spark, text.clean_label, cases) == cases


def test_clean_supplier_preserves_inner_spaces_and_punctuation(spark):
    cases = {" Acme  #1 ltd\xa0": "ACME  #1 LTD", "Brøstraße": "BRØSTRASSE"}
    assert applied(spark, text.clean_supplier, cases) == cases


def test_pounds_rounds_half_to_even(spark):
    expected_labels = {
        "2.50": "£2",
        "3.50": "£4",
        "1234567.51": "£1,234,568",
        "-1000.50": "£-1,000",
    }
    cases = {Decimal(amount): label for amount, label in expected_labels.items()}
    assert applied(spark, money.pounds, cases, "decimal(18,2)") == cases


def test_share_above_uses_exclusive_threshold(spark):
    cases = [
        ("0.45", "3.00", False),
        ("150000000000000.01", "1000000000000000.00", True),
        ("-16", "-100", True),
        ("16", "-100", False),
        ("5", "0", False),
    ]
    df = create_literal_table(
        spark,
        [
            (Decimal(amount), Decimal(total), expected)
            for amount, total, expected in cases
        ],
        "part decimal(38,2), whole decimal(38,2), above boolean",
    )
    results = df.select(
        "above", money.share_above("part", "whole", Decimal("0.15"))
    ).collect()
    assert all(expected == actual for expected, actual in results)


def test_month_label_formats_month_index_as_year_month(spark):
    cases = {2024 * 12: "2024-01", 2024 * 12 - 1: "2023-12"}
    assert applied(spark, dates.month_label, cases, "int") == cases
