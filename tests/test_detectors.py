import random
from datetime import date
from decimal import Decimal

import pytest

from pursewatch import schemas
from pursewatch.operators import anomalies, repeats, thresholds
from pursewatch.operators.anomalies import AnomalyLimits
from pursewatch.plans import detection
from pursewatch.rules import RuleBook
from pursewatch.sources.tables import Tables
from tests.builders import (
    BASE_DATE,
    create_data_dir,
    create_ledger_df,
    assign_payment_ids,
    payment,
    rows,
)


@pytest.fixture(scope="module")
def built_in_thresholds(spark):
    return RuleBook.built_in(spark).thresholds


def test_high_payments_flags_only_amounts_strictly_above_known_threshold(
    spark, built_in_thresholds
):
    payments = [payment(amount) for amount in ("934000.00", "934000.01", "-2000000")]
    payments.append(payment(10**9, department="Other"))
    findings_df = anomalies.high_payments(
        create_ledger_df(spark, payments), built_in_thresholds
    )
    assert rows(findings_df, "payment_id", "details") == [
        (2, "Payment of £934,000 exceeds £934,000 threshold")
    ]


def test_duplicate_pair_within_window_flags_and_counts_full_series(spark):
    days_by_supplier = {
        "week": [0, 7],
        "same day": [0, 0],
        "eight": [0, 8],
        None: [0, 1, 100, 200],
    }
    payments = [
        payment(30000, day, supplier=name)
        for name in days_by_supplier
        for day in days_by_supplier[name]
    ]
    payments += [payment(department=name) for name in "AB"]
    findings_df = anomalies.duplicate_patterns(create_ledger_df(spark, payments))
    assert rows(findings_df, "supplier", "severity", "details") == [
        (None, "high", "£30,000 paid 4 times within 7 days"),
        ("same day", "medium", "£30,000 paid 2 times within 7 days"),
        ("week", "medium", "£30,000 paid 2 times within 7 days"),
    ]


def test_spend_concentration_uses_net_spend_and_exclusive_threshold(spark):
    spend = {"A": [15, 16, 69], "Nets to zero": [100, -100], "Refunded": [1000, -990]}
    payments = [
        payment(amount, department=department, supplier=str(amount))
        for department in spend
        for amount in spend[department]
    ]
    findings_df = anomalies.detect_supplier_concentration(
        create_ledger_df(spark, payments)
    ).filter("severity = 'high'")
    assert rows(findings_df, "amount", "details") == [
        (16, "16.0% of department total spend (>15.0% threshold)"),
        (69, "69.0% of department total spend (>15.0% threshold)"),
        (1000, "10000.0% of department total spend (>15.0% threshold)"),
    ]


def test_transaction_share_at_threshold_is_not_flagged(spark):
    payments = [
        payment(department=str(size), supplier=str(n))
        for size in (9, 10)
        for n in range(size)
    ]
    findings_df = anomalies.detect_supplier_concentration(
        create_ledger_df(spark, payments)
    )
    assert rows(findings_df, "department", "details") == 9 * [
        ("9", "11.1% of department transactions (>10.0% threshold)")
    ]


def test_anomaly_limits_are_configurable(spark, built_in_thresholds):
    payments = create_ledger_df(
        spark, [payment(5, 0), payment(5, 30), payment(90, supplier="BETA")]
    )
    limits = AnomalyLimits(
        30, 2, spend_share=Decimal("0.875"), transaction_share=Decimal("0.7")
    )
    findings_df = anomalies.detect_anomalies(payments, built_in_thresholds, limits)
    assert rows(findings_df, "severity", "details") == [
        ("high", "90.0% of department total spend (>87.5% threshold)"),
        ("high", "£5 paid 2 times within 30 days"),
    ]


def test_run_without_anomalies_overwrites_findings_with_header_only_csv(
    spark, tmp_path
):
    flagged_dir = create_data_dir(
        tmp_path / "flagged", payments=assign_payment_ids([payment(5000)])
    )
    assert detection.detect_anomalies(spark, flagged_dir, str(tmp_path)).count() == 3
    clean_payments = assign_payment_ids([payment(supplier=str(n)) for n in range(10)])
    clean_dir = create_data_dir(tmp_path / "clean", payments=clean_payments)
    assert detection.detect_anomalies(spark, clean_dir, str(tmp_path)).isEmpty()
    (part_file,) = (tmp_path / "anomalies").glob("*.csv")
    assert part_file.read_text() == ",".join(schemas.ANOMALY_COLUMNS) + "\n"


def test_duplicate_burst_ends_when_gap_exceeds_window(spark):
    payments = create_ledger_df(
        spark, [payment(day=day) for day in (14, 7, 0, 0, 22, 100, 107)]
    )
    bursts_df = repeats.find_duplicate_bursts(payments)
    assert rows(bursts_df, "first_payment_id", "transactions", "excess_amount") == [
        (3, 4, 300),
        (6, 2, 100),
    ]


@pytest.mark.parametrize("count, days", [(500, 200), (1500, 40)])
def test_near_duplicates_match_brute_force(spark, count, days):
    rng = random.Random(count)
    records = [
        (n + 1, rng.randrange(800, 1600), rng.randrange(days)) for n in range(count)
    ]
    expected = []
    for payment_id, pennies, day in records:
        candidates = [
            (
                abs(pennies - match_pennies),
                day - match_day,
                match_id,
                pennies - match_pennies,
            )
            for match_id, match_pennies, match_day in records
            if 0 <= day - match_day <= 7
            and 0 < 100 * abs(pennies - match_pennies) <= pennies
        ]
        if candidates:
            _, days_apart, match_id, difference = min(candidates)
            expected.append(
                (payment_id, match_id, Decimal(difference) / 100, days_apart)
            )
    payments = create_ledger_df(
        spark, [payment(pennies / 100, day) for _, pennies, day in records]
    )
    assert rows(repeats.find_near_duplicates(payments).drop("amount")) == expected


def test_outlier_fences_do_not_depend_on_large_supplier_cutoff(
    spark, built_in_thresholds
):
    rng = random.Random(4)
    suppliers = ["GIANT"] * 300 + ["ORDINARY"] * 40 + ["RARE"] * 9
    payments = create_ledger_df(
        spark,
        [payment(int(rng.lognormvariate(10, 2)), supplier=name) for name in suppliers],
    )
    expected = rows(thresholds.find_supplier_outliers(payments, built_in_thresholds))
    assert len(expected) > 20
    assert (
        rows(thresholds.find_supplier_outliers(payments, built_in_thresholds, 100))
        == expected
    )


def test_only_stale_thresholds_are_recalibrated(spark, tmp_path):
    payments = [
        payment(7, date=date(2024, 4, 1)),
        payment(8, date=date(2024, 4, 2), department="DfT"),
        payment(9, department="New"),
    ]
    data_dir = create_data_dir(tmp_path / "data", payments=assign_payment_ids(payments))
    detection.calibrate_thresholds(spark, data_dir, str(tmp_path))
    assert rows(Tables(spark, str(tmp_path)).thresholds) == [
        ("DfT", 8, date(2024, 4, 2)),
        ("HMRC", 1000, BASE_DATE),
        ("Home Office", 1000, BASE_DATE),
        ("New", 9, BASE_DATE),
    ]
