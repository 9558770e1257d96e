"""Tests that each warning sign detects its target pattern without false positives."""

from datetime import date
from decimal import Decimal

import pytest

from pursewatch import schemas
from pursewatch.operators import warning_signs
from pursewatch.plans import detection
from pursewatch.sources.tables import create_literal_table
from tests.builders import (
    BASE_DATE,
    create_data_dir,
    create_ledger_df,
    assign_payment_ids,
    payment,
    rows,
)

WEEKLY_DAY_OFFSETS = [7 * week for week in range(52)]


@pytest.mark.parametrize(
    "days, surplus",
    [
        (WEEKLY_DAY_OFFSETS, 0),
        ([day for day in WEEKLY_DAY_OFFSETS if day != 70], 0),
        ([*WEEKLY_DAY_OFFSETS, 70], 1),
        *(([*WEEKLY_DAY_OFFSETS, 70 + offset], 1) for offset in (1, 3, 6)),
        ([0, 7], 1),
        ([0, 8], 0),
        ([0, 1, 2], 2),
    ],
)
def test_weekly_instalments_are_not_flagged_as_duplicates(spark, days, surplus):
    payments_df = create_ledger_df(spark, [payment(1000, day) for day in days])
    actual_rows = rows(
        warning_signs.find_unrecovered_duplicates(payments_df), "outstanding"
    )
    assert actual_rows == ([(1000 * surplus,)] if surplus else [])


def test_duplicate_is_offset_only_by_matching_refund_on_or_after_its_date(spark):
    payments = [payment(50, day) for day in (10, 10, 12)]
    refunds = [
        payment(-50, 9),
        payment(-50, 10),
        payment(-49, 20),
        payment(-50, 20, supplier="B"),
    ]
    duplicates_df = warning_signs.find_unrecovered_duplicates(
        create_ledger_df(spark, payments + refunds)
    )
    assert rows(duplicates_df) == [("HMRC", "ALPHA", 50, date(2024, 1, 11), 2, 1, 50)]


def test_supplier_name_variant_is_not_flagged_as_new(spark, tmp_path):
    earlier_payments = [
        payment(supplier=name) for name in ("ALPHA LTD", "BETA", "GAMMA", "ALPHA LTD")
    ]
    later_payments = [
        payment(5, 300, supplier="ALPHA LTD"),
        payment(2000, 400, supplier="ALPHA LIMITED"),
        payment(2000, 365, supplier="BETA"),
        payment(2000, 366, supplier="GAMMA"),
        payment(2000, 365, supplier="TOO EARLY TO TELL"),
        payment(1000, 400, supplier="ON THE THRESHOLD"),
        payment(1001, 400, supplier="STRANGER"),
    ]
    data_dir = create_data_dir(
        tmp_path, payments=assign_payment_ids(earlier_payments + later_payments)
    )
    flagged_df = detection.unfamiliar_supplier_payments(spark, data_dir)
    assert rows(flagged_df, "supplier", "standing") == [
        ("GAMMA", "dormant"),
        ("STRANGER", "new"),
    ]


@pytest.mark.parametrize(
    "count, moved, bunched",
    [(20_000_000, 0, False), (200_000, 0, False), (200_000, 0.3, True)],
)
def test_threshold_bunching_flags_spike_but_not_smooth_decline(
    spark, count, moved, bunched
):
    samples_df = spark.range(count, numPartitions=8).selectExpr(
        "5000 * exp(randn(1)) AS wanted"
    )
    payments_df = samples_df.selectExpr(
        "'HMRC' AS department",
        f"IF(wanted BETWEEN 26000 AND 27300 AND rand(2) < {moved}, 25990, wanted) AS amount",
    )
    thresholds_df = create_literal_table(
        spark, [("HMRC", Decimal(26000), BASE_DATE)], schemas.THRESHOLDS_SCHEMA
    )
    (result,) = warning_signs.detect_threshold_bunching(
        payments_df, thresholds_df
    ).collect()
    assert result.just_under > result.just_over
    assert result.bunched == bunched == (abs(result.z_score) > 3)
