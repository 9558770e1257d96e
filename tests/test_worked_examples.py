"""Test the boundary conditions of each job on small datasets with hand-calculated expected results.

Unless a case overrides them, a payment is £100 from HMRC to ALPHA on 1 January 2024 and matches no
rule; thresholds are £1,000; the keywords are 'cloud', 'legal' and 'ink', in priority order; and the
only lookup rule maps HMRC's 'Desks' expense type to Administrative.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from pursewatch.plans.catalogue import get_jobs
from tests.builders import (
    BASE_DATE,
    HEADER,
    NOON,
    assert_same_rows,
    csv_bytes,
    create_data_dir,
    deliveries,
    line,
    assign_payment_ids,
)
from tests.builders import payment as paid


class Case(NamedTuple):
    tables: dict
    columns: list[str]
    expected: list[tuple]
    only: str


def make_case(payments, columns, *expected, only="true", **tables) -> Case:
    return Case(
        {"payments": assign_payment_ids(payments), **tables},
        columns.split(),
        list(expected),
        only,
    )


def date_from_offset(number: int) -> date:
    return BASE_DATE + timedelta(days=number)


def to(supplier, amount=100, number=0, **fields) -> dict:
    return paid(amount, number, supplier=supplier, **fields)


def payment_with_description(description, amount=100, **fields) -> dict:
    return paid(amount, description=description, **fields)


def payment_in_month(year, month, amount=100, **fields) -> dict:
    return paid(amount, date=date(year, month, 1), **fields)


def make_category_reviews(*categories) -> list[tuple]:
    return [
        (payment_id, payment_id, category, NOON)
        for payment_id, category in enumerate(categories, 1)
    ]


DFT = {"department": "DfT"}
HOME = {"department": "Home Office"}
SPEND = "supplier_concentration_spend"
ROWS = "supplier_concentration_txn"

DETECTION_CASES = {
    "refund_matching": make_case(
        [paid(5, 0), paid(5, 3), paid(5, 3), paid(-5, 3), paid(-5, 400), paid(5, 401)]
        + [to("", 7), to("", -7), paid(-9, 0), paid(9, 1)],
        "refund_id original_id days_to_refund refunds_on_original",
        (4, 3, 0, 2),
        (5, 3, 397, 2),
        (8, None, None, None),
        (9, None, None, None),
    ),
    "split_payments": make_case(
        [
            paid(1000, 0),
            paid("500.01", 7),
            paid(600, 15),
            paid(500, 15),
            paid("1000.01", 15),
        ]
        + [to("", 600), to("", 600)],
        "date first_date transactions total_amount",
        (date_from_offset(7), date_from_offset(0), 2, 1500.01),
    ),
    "cross_department_duplicates": make_case(
        [paid(5, 7), paid(5, 14, **DFT), paid(5, 0, **HOME), paid(5, 22), paid(5, 22)]
        + [to(None), to(None, **DFT), to(""), to("", **DFT)],
        "payment_id partners match_id match_department days_apart",
        (1, 2, 2, "DfT", 7),
        (2, 1, 1, "HMRC", 7),
        (3, 1, 1, "HMRC", 7),
    ),
    "recurring_payments": make_case(
        [
            paid(amount, day_offset)
            for amount, day_offsets in enumerate(
                [
                    (0, 6, 14),
                    (0, 8, 16),
                    (0, 26, 26, 61),
                    (0, 5, 12),
                    (0, 9, 16),
                    (0, 25, 55),
                    (0, 36, 66),
                    (0, 7, 7),
                ],
                start=1,
            )
            for day_offset in day_offsets
        ],
        "amount cadence instalments extra_rows flagged_as_duplicate",
        (1, "weekly", 3, 0, True),
        (2, "weekly", 3, 0, False),
        (3, "monthly", 3, 1, True),
    ),
    "trailing_threshold_backtest": make_case(
        [
            payment_in_month(2024, 1, 50),
            payment_in_month(2024, 9, 50),
            payment_in_month(2024, 9, 51),
            payment_in_month(2025, 6),
        ],
        "month history_rows threshold flagged flagged_spend",
        ("2024-01", 0, None, 0, 0),
        ("2024-09", 1, 50, 1, 51),
        ("2025-06", 0, None, 0, 0),
    ),
    "supplier_amount_outliers": make_case(
        [paid(amount) for amount in (1, 2, 3, 4, 5, 6, 7, 8, 23, "23.01")]
        + [to("NINE ROWS", amount) for amount in (*[1] * 8, 5000)],
        "payment_id quartile_25 quartile_75 fence already_high",
        (10, 3, 8, 23, False),
    ),
    "supplier_risk_register": make_case(
        [
            to("B", 2000),
            to("A", 2000),
            to("C", 1000),
            to("C", 1000),
            to("C", 999),
            to("", 1),
        ],
        "supplier rank high_payments duplicate_patterns concentration_flags high_severity",
        ("A", 1, 1, 0, 2, 2),
        ("B", 2, 1, 0, 2, 2),
        ("C", 3, 0, 1, 2, 1),
    ),
    "flagged_spend_by_category": make_case(
        [
            paid(2000),
            paid(2000),
            *(to(None, 100, n) for n in (0, 7, 90)),
            paid(350),
            paid(350, 8),
        ],
        "high_rows repeated_rows flagged_rows flagged_spend flagged_spend_pct",
        (2, 5, 5, 4300, 86),
    ),
    "anomaly_breakdowns": make_case(
        [paid(), paid()],
        "breakdown value count rank",
        ("total", "", 3, 1),
        ("severity", "medium", 2, 1),
        ("severity", "high", 1, 2),
        ("type", "duplicate_pattern", 1, 1),
        ("type", SPEND, 1, 2),
        ("type", ROWS, 1, 3),
        only="breakdown IN ('total', 'severity', 'type')",
    ),
    "top_anomalies": make_case(
        [to("", 2000), to(None, 2000)],
        "rank anomaly_type supplier",
        (1, "high_payment", None),
        (2, "high_payment", ""),
        (3, SPEND, None),
        (4, SPEND, ""),
        (5, ROWS, None),
    ),
}

PROCUREMENT_CASES = {
    "rolling_supplier_concentration": make_case(
        [
            to("ON THE LIMIT", 15),
            to("OVER", 16),
            to("REST", 13),
            *(to(str(n), 8) for n in range(7)),
        ]
        + [
            payment_in_month(2024, 12, 0, supplier=None),
            payment_in_month(2025, 1, 0, supplier=""),
        ],
        "month supplier spend_pct transactions_pct",
        ("2024-01", "OVER", 16, 10),
        ("2024-12", "OVER", 16, 100 / 11),
        ("2025-01", None, None, 50),
        ("2025-01", "", None, 50),
    ),
    "category_market_concentration": make_case(
        [
            to("B", 30),
            to("A", 30),
            *(to(supplier, 10) for supplier in "CDEF"),
            to("", 900),
            to("A", -5),
        ],
        "suppliers gross_spend top_supplier top_share_pct top_five_pct concentration_index",
        (6, 100, "A", 30, 90, 2200),
    ),
    "supplier_spend_movers": make_case(
        [
            payment_in_month(2024, 12, 5, supplier="B"),
            payment_in_month(2024, 1, 5, supplier="A"),
            payment_in_month(2023, 12, 1, supplier=None),
            payment_in_month(2023, 1, 2, supplier=""),
            payment_in_month(2022, 12, 9, supplier="OLD"),
            payment_in_month(2023, 6),
            payment_in_month(2024, 6),
        ],
        "direction rank supplier change department_change",
        ("rise", 1, "A", 5, 7),
        ("rise", 2, "B", 5, 7),
        ("fall", 1, "", -3, 7),
    ),
    "supplier_pareto": make_case(
        [to("B", 40), to("A", 40, **DFT), to("C", 20), to("C", -20), to(None, 500)],
        "supplier rank cumulative_pct core",
        ("A", 1, 40, True),
        ("B", 2, 80, True),
        ("C", 3, 100, False),
    ),
    "shared_supplier_spend": make_case(
        [to("A", 1), to("A", 2, **DFT), to("B"), to("C", **DFT), to(""), to("", **DFT)]
        + [to("B", description="cloud", **DFT), to("C", -1)],
        "department_a department_b shared_suppliers spend_a spend_b overlap",
        ("DfT", "HMRC", 1, 2, 1, 1 / 3),
    ),
    "supplier_name_matches": make_case(
        [
            to("A & B LTD"),
            to("A AND B"),
            to("LTD"),
            to("PLC"),
            to("SMITHY", postcode="Z9"),
        ]
        + [
            to("SMITH", postcode="z1 1"),
            to("SMYTHE", postcode="Z11"),
            to("SMXXX", postcode="Z11"),
        ],
        "supplier_a supplier_b edits shares_postcode",
        ("A & B LTD", "A AND B", 0, False),
        ("SMITH", "SMYTHE", 2, True),
    ),
    "resolve_supplier_groups": make_case(
        [
            to(supplier, postcode="Z1")
            for supplier in ("AAAA", "AABB", "AABB", "BBBB", "BBBB", "ACCC", "")
        ],
        "supplier group_name spellings group_spend",
        ("AAAA", "AABB", 3, 500),
        ("AABB", "AABB", 3, 500),
        ("BBBB", "AABB", 3, 500),
        ("ACCC", "ACCC", 1, 100),
    ),
    "resolved_supplier_anomalies": make_case(
        [to("A", 1), to("A LTD", 1, 7), to("A", 2), to("A LTD", 2, 8)]
        + [to("A", 3), to("A", 3), to("A LTD", 3, 90), to(None, 4), to("", 4)],
        "supplier amount count spellings revealed",
        ("A", 1, 2, 2, True),
        ("A", 3, 3, 2, False),
        only="anomaly_type = 'duplicate_pattern'",
    ),
}

CLASSIFICATION_CASES = {
    "tier_coverage": make_case(
        [
            payment_with_description("cloud", expense_type="Desks"),
            payment_with_description("cloud", expense_type="legal"),
            payment_with_description(None),
        ]
        + [payment_with_description("", expense_type="Desks", **DFT)],
        "tier transactions pct cumulative_pct",
        (0, 1, 25, 25),
        (1, 1, 25, 50),
        (2, 0, 0, 50),
        (3, 2, 50, 100),
    ),
    "category_distribution": make_case(
        [
            payment_with_description("legal", 900),
            payment_with_description("cloud"),
            paid(1),
            paid(1),
        ],
        "category rank pct_of_total_transactions",
        ("Uncategorised", 1, 50),
        ("IT", 2, 25),
        ("Legal", 3, 25),
    ),
    "rule_accuracy": make_case(
        [
            payment_with_description("cloud"),
            payment_with_description("cloud"),
            payment_with_description("Misc"),
            payment_with_description("legal"),
        ],
        "category labelled predicted precision recall f1",
        ("IT", 2, 2, 0.5, 0.5, 0.5),
        ("Legal", 1, 0, None, 0, 0),
        ("Uncategorised", 0, 1, 0, None, 0),
        category_reviews=[
            *make_category_reviews("IT", "IT", "IT"),
            (4, 2, "Legal", NOON),
            (5, 1, None, datetime(2026, 1, 1)),
            (6, 3, "Grants", datetime(2020, 1, 1)),
            (7, 99, "Grants", NOON),
        ],
    ),
    "classify_keywords_only": make_case(
        [
            payment_with_description(description, expense_type="Desks")
            for description in ("legal cloud", "INK", "Misc")
        ],
        "payment_id category tier conflict",
        (1, "IT", 1, True),
        (2, "Administrative", 1, False),
        (3, "Uncategorised", 3, False),
    ),
    "whole_word_reclassification": make_case(
        [
            payment_with_description("drinks", expense_type="legal"),
            payment_with_description("ink-jet"),
            payment_with_description("cloud9"),
        ],
        "payment_id substring_category word_category word_tier",
        (1, "Administrative", "Legal", 2),
        (3, "IT", "Uncategorised", 3),
    ),
    "classify_by_supplier_history": make_case(
        [
            payment_with_description("legal"),
            payment_with_description("cloud", -5, **DFT),
            paid(),
            payment_with_description("cloud", supplier=""),
            to(""),
        ],
        "payment_id category support share",
        (3, "IT", 1, 0.5),
        (5, "Uncategorised", 0, None),
    ),
    "uncategorised_backlog": make_case(
        [
            payment_with_description("b"),
            payment_with_description("a"),
            payment_with_description("", expense_type=None),
            payment_with_description(None, expense_type=""),
        ]
        + [payment_with_description("cloud")],
        "expense_type transactions common_description rank coverage_after_pct",
        ("", 2, None, 1, 60),
        ("Sundry", 2, "a", 2, 100),
    ),
    "keyword_effectiveness": make_case(
        [
            payment_with_description("legal cloud cloud", 1),
            payment_with_description("legal", 2, expense_type="cloud"),
        ]
        + [payment_with_description("legal", 4, expense_type="Desks")],
        "keyword matches wins losses won_spend",
        ("cloud", 2, 1, 0, 1),
        ("legal", 3, 1, 1, 2),
        ("ink", 0, 0, 0, 0),
    ),
    "expense_type_coverage": make_case(
        [
            paid(expense_type=expense_type)
            for expense_type in ("desks", "Desks", "", None)
        ],
        "rank expense_type pct cumulative_pct distinct_types rule_category",
        (1, "Desks", 25, 25, 2, "Administrative"),
        (2, "desks", 25, 50, 2, None),
    ),
    "lookup_rule_usage": make_case(
        [
            paid(expense_type=expense_type)
            for expense_type in ("Desks", " DESKS.", "Desk")
        ]
        + [paid(expense_type="Desks", **DFT)],
        "expense_type transactions spend near_misses",
        ("Desks", 1, 100, 1),
    ),
    "suggest_lookup_rules": make_case(
        [
            paid(expense_type=expense_type)
            for expense_type in [*"AAAABBBCC", *["Desks"] * 3, "A"]
        ],
        "expense_type category labelled agreeing transactions",
        ("A", "IT", 4, 3, 5),
        category_reviews=make_category_reviews(
            *["IT"] * 3 + ["Legal"] * 2 + ["IT"] * 4 + ["Administrative"] * 3
        ),
    ),
}

REPORT_CASES = {
    "spend_cube": make_case(
        [
            to(None, 5, expense_area=None),
            to("", -2, expense_area=""),
            to("", 4, 365, **DFT),
        ]
        + [to("", 8, 366)],
        "expense_area year transactions spend refunds unique_suppliers",
        (None, None, 4, 15, -2, 2),
        (None, 2024, 3, 7, -2, 2),
        (None, 2025, 1, 8, 0, 1),
        ("", None, 2, 3, -2, 2),
        ("", 2024, 2, 3, -2, 2),
        ("Area", None, 2, 12, 0, 1),
        ("Area", 2024, 1, 4, 0, 1),
        ("Area", 2025, 1, 8, 0, 1),
        only="department IS NULL AND category IS NULL",
    ),
    "spend_overview": make_case(
        [to(None, -10, 30), to("", 0, 30), paid(25, 60), paid(45, 60, **DFT)],
        """months_covered median_transaction_value unique_suppliers average_monthly_spend_gbp
           negative_transactions zero_value_transactions largest_supplier_share_pct""",
        (3, 12.5, 3, 20, 1, 1, 700 / 6),
    ),
    "amount_distribution": make_case(
        [paid(amount) for amount in (10, 20, 30, 40)],
        "scope quartile_25 median quartile_75 percentile_95",
        *((scope, 20, 25, 30, 40) for scope in ("overall", "department", "category")),
    ),
    "top_suppliers": make_case(
        [
            *(to(supplier, 10) for supplier in ("C", "B", "A", "", None)),
            to("Z", 60),
            to("Z", -10, **DFT),
        ],
        "rank supplier pct_of_total_spend",
        (1, "Z", 50),
        (2, None, 10),
        (3, "", 10),
        (4, "A", 10),
        (5, "B", 10),
    ),
    "top_departments": make_case(
        [to(None, 5), to("", -5), paid(0, **DFT), paid(0, **DFT)],
        "rank department unique_suppliers pct_of_total_spend pct_of_total_transactions",
        (1, "DfT", 1, 0, 50),
        (2, "HMRC", 2, 0, 50),
    ),
    "category_spend": make_case(
        [
            payment_with_description("legal", 30),
            payment_with_description("cloud", 30),
            paid(50),
            paid(-10),
        ],
        "category rank pct_of_total_spend",
        ("Uncategorised", 1, 40),
        ("IT", 2, 30),
        ("Legal", 3, 30),
    ),
    "monthly_trends": make_case(
        [paid(75, 60), paid(25, 30, month="2030-01")],
        "period rank pct_of_total_spend",
        ("2024-01", 1, 25),
        ("2024-03", 2, 75),
    ),
    "monthly_trend_alerts": make_case(
        [
            payment_in_month(2024, month, amount, department=department)
            for department, july_amount in {"A": 20, "B": 21, "C": 5, "D": 4}.items()
            for month, amount in ((1, 60), (7, july_amount))
        ]
        + [paid(60)],
        "department month direction baseline change_pct",
        ("B", "2024-07", "surge", 10, 110),
        ("D", "2024-07", "drop", 10, -60),
        ("HMRC", "2024-07", "drop", 10, -100),
    ),
    "year_end_surge": make_case(
        [
            payment_in_month(2023, 4, 110),
            payment_in_month(2024, 3, 15),
            payment_in_month(2024, 4, 999),
        ]
        + [
            payment_in_month(2023, 4, 110, **DFT),
            payment_in_month(2024, 3, 16, **DFT),
            payment_in_month(2024, 3, **HOME),
        ],
        "department financial_year march_ratio surge",
        ("HMRC", 2023, 1.5, False),
        ("DfT", 2023, 1.6, True),
        ("Home Office", 2023, None, False),
    ),
    "summary_stats_document": make_case(
        [
            payment_with_description("cloud", 1500),
            to("BETA", 250, 31),
            to("BETA", 250, 38),
        ],
        "path number_value",
        ("overview.total_spend_gbp", 2000),
        ("amount_distribution.median", 250),
        ("top_categories.0.pct_of_total_spend", 75),
        ("monthly_trends.1.spend", 500),
        ("anomalies.total", 6),
        ("anomalies.high_severity", 3),
        only="path RLIKE 'total_spend_gbp|median$|ies.0.*_spend|trends.1.spend|ies.(total|high)'",
    ),
    "department_quality_profile": make_case(
        [to(None, 0, description="ten chars!"), to("", -1, description="just nine")]
        + [to(" ", description=None, **DFT)] * 2,
        "department rank unique_suppliers null_suppliers empty_suppliers useful_description_pct",
        ("DfT", 1, 1, 0, 0, 0),
        ("HMRC", 2, 2, 1, 1, 50),
    ),
    "repeated_transaction_numbers": make_case(
        [paid(transaction_number=number) for number in ("007", "7", "", None)]
        + [to(None, transaction_number=None, **DFT)],
        "transaction_number occurrences departments suppliers dates",
        (None, 2, 2, 2, 1),
    ),
    "publication_coverage": make_case(
        [
            paid(loaded_at=datetime(2024, 3, 31, 23)),
            paid(loaded_at=datetime(2024, 4, 1)),
        ]
        + [payment_in_month(2024, 3, loaded_at=datetime(2024, 3, 30))],
        "month missing first_delay_days last_delay_days late_rows",
        ("2024-01", False, 60, 61, 1),
        ("2024-02", True, None, None, 0),
        ("2024-03", False, -1, -1, 0),
    ),
}

LOADING_CASES = {
    "check_file_headers": make_case(
        [],
        "path accepted missing extra_columns",
        ("HMRC/turned.csv", True, "", 3),
        ("HMRC/off.csv", False, "Department family|Entity", 2),
        spend_files=deliveries(
            {
                "HMRC/turned.csv": b"\r\n"
                + csv_bytes(header=["a\nb", *HEADER[::-1], "", ""]),
                "HMRC/off.csv": csv_bytes(
                    header=["department family", "Entity ", *HEADER[2:]]
                ),
                "hmrc/unknown.csv": csv_bytes(),
            }
        ),
    ),
    "repeated_deliveries": make_case(
        [],
        "path original_path same_name transactions spend",
        ("0/HMRC/a.csv", "1/HMRC/a.csv", True, 1, 100),
        ("1/HMRC/b.csv", "1/HMRC/a.csv", False, 1, 100),
        spend_files=[
            ("0/HMRC/a.csv", NOON + timedelta(seconds=1), csv_bytes(line(), line("?"))),
            *(
                (f"1/HMRC/{name}.csv", NOON, csv_bytes(line(), line("?")))
                for name in "ba"
            ),
            ("1/HMRC/c.csv", NOON, csv_bytes(line(), line("?"), ending="\r\n")),
            *((f"1/HMRC/{name}.csv", NOON, b"not the agreed header") for name in "de"),
        ],
    ),
    "republication_changes": make_case(
        [paid(transaction_number=number) for number in (None, "1", "2", "3")],
        "transaction_number change rows_after amount_before amount_after",
        ("1", "restated", 2, 100, 100),
        ("2", "restated", 1, 100, 100.01),
        ("3", "withdrawn", 0, 100, 0),
        ("4", "added", 1, 0, 100),
        spend_files=deliveries(
            {
                "1/HMRC/old.csv": csv_bytes(),
                "0/HMRC/old.csv": csv_bytes(
                    line(number="", text="reworded"),
                    line("50"),
                    line("50"),
                    line("100.01", number="2"),
                    line("?", number="3"),
                    line(number="4"),
                ),
                "2/HMRC/new.csv": csv_bytes(line()),
            }
        ),
    ),
    "source_column_profile": make_case(
        [],
        "header mapped cells blank_cells damaged_cells max_length",
        ("Amount", True, 2, 0, 1, 2),
        ("", False, 2, 1, 0, 1),
        spend_files=deliveries(
            {"HMRC/a.csv": b"Amount,,Amount\n\xa35, ,ignored,beyond\n7\n"}
        ),
    ),
    "suspected_date_swaps": make_case(
        [],
        "path record_no likely_date",
        ("HMRC/most.csv", 4, date(2025, 3, 7)),
        spend_files=deliveries(
            {
                f"HMRC/{name}.csv": csv_bytes(
                    *(line(paid=f"{day_month}/2025") for day_month in dates.split())
                )
                for name, dates in {
                    "most": "1/3 3/3 20/3 3/7 4/7",
                    "half": "1/3 3/7",
                }.items()
            }
        ),
    ),
}

CASES = {
    **DETECTION_CASES,
    **PROCUREMENT_CASES,
    **CLASSIFICATION_CASES,
    **REPORT_CASES,
    **LOADING_CASES,
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    def run_job(name, tmp_dir):
        tables, columns, _, row_filter = CASES[name]
        result_df = get_jobs()[name](spark, create_data_dir(tmp_dir, **tables))
        return result_df.filter(row_filter).select(columns).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), CASES[name].expected)
