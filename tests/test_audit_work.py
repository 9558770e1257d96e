"""Test evidence packs and audit samples against hand-calculated or brute-force results."""

import csv
import random
from bisect import bisect_right
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest

from pursewatch.operators import anomalies, audit_work
from pursewatch.plans.detection import finding_evidence_packs
from pursewatch.primitives.ranking import rank_within
from pursewatch.sources.tables import Tables
from tests import awkward
from tests.builders import (
    create_data_dir,
    create_ledger_df,
    assign_payment_ids,
    payment,
    rows,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_rank_within_matches_window_functions_across_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    df = spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END AS name",
        "IF(id % 2 = 0, NULL, id) AS value",
    )
    window = "OVER (PARTITION BY name ORDER BY id)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() {window}",
        f"coalesce(sum(value) {window}, 0)",
        f"lag(value) {window}",
    )
    ranked_df = rank_within(df, ["name"], ["id"], running=["value"], previous=["value"])
    assert rows(ranked_df) == rows(expected_df)
    partition_rows = ranked_df.selectExpr(
        "name", "rank", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in partition_rows if row.name == "hot"}) > 1


def test_duplicate_evidence_lists_full_series_ordered_by_date_and_id(spark, tmp_path):
    series = [payment(5, day, supplier=None) for day in (90, 7, 0, 7)]
    payments = assign_payment_ids(
        [*series, payment(5, supplier=""), payment(1001, supplier=None)]
    )
    evidence_df = finding_evidence_packs(
        spark, create_data_dir(tmp_path, payments=payments)
    )

    def get_evidence_rows(anomaly_type):
        filtered_df = evidence_df.filter(evidence_df.anomaly_type == anomaly_type)
        return rows(
            filtered_df, "case_id", "line_no", "payment_id", "days_since_previous"
        )

    assert get_evidence_rows("high_payment") == [(6, 1, 6, None)]
    assert get_evidence_rows("duplicate_pattern") == [
        (1, 1, 3, None),
        (1, 2, 2, 7),
        (1, 3, 4, 0),
        (1, 4, 1, 83),
    ]
    null_supplier_rows = [
        (1, 1, 3, None),
        (1, 2, 6, 0),
        (1, 3, 2, 7),
        (1, 4, 4, 0),
        (1, 5, 1, 83),
    ]
    assert get_evidence_rows("supplier_concentration_spend") == null_supplier_rows
    assert get_evidence_rows("supplier_concentration_txn") == [
        *null_supplier_rows,
        (5, 1, 5, None),
    ]


def test_evidence_row_count_matches_finding_count(spark, tmp_path):
    tables = Tables(spark, create_data_dir(tmp_path, **awkward.tables(seed=5)))
    finding_cols = ["anomaly_type", "severity", "department", "supplier", "details"]
    cases = audit_work.build_evidence(tables.payments, tables.thresholds).groupBy(
        "case_id", *finding_cols
    )
    findings_df = anomalies.detect_anomalies(tables.payments, tables.thresholds)
    assert (
        rows(cases.count(), *finding_cols, "count")
        == rows(findings_df, *finding_cols, "count")
        != []
    )


def test_packs_are_partitioned_by_department_and_overwritten_on_rerun(spark, tmp_path):
    def write_and_read_packs(run_name, departments):
        payments = assign_payment_ids(
            [payment(department=d, supplier=' "A",\nB') for d in departments]
        )
        data_dir = create_data_dir(tmp_path / run_name, payments=payments)
        finding_evidence_packs(spark, data_dir, str(tmp_path))
        rows_by_pack = {pack.name: set() for pack in tmp_path.glob("packs/pack=*")}
        for part_file in tmp_path.glob("packs/*/*.csv"):
            with part_file.open(newline="") as stream:
                reader = csv.DictReader(stream)
                rows_by_pack[part_file.parent.name] |= {
                    (row["department"], row["supplier"]) for row in reader
                }
        return rows_by_pack

    assert write_and_read_packs("a", ["HMRC", "Work/Pensions"]) == {
        "pack=HMRC": {("HMRC", ' "A",\nB')},
        "pack=Work%2FPensions": {("Work/Pensions", ' "A",\nB')},
    }
    assert list(write_and_read_packs("b", ["HMRC"])) == ["pack=HMRC"]
    assert write_and_read_packs("c", []) == {}


def test_draw_on_boundary_selects_next_payment(spark):
    # Four draws over 800 pennies select offsets 100, 300, 500 and 700.
    amounts = [1, "0.01", -9, 0, "1.99", 2, 3]
    sample_df = audit_work.monetary_unit_sample(
        create_ledger_df(spark, map(payment, amounts)), draws=4
    )
    assert rows(sample_df, "payment_id", "hits", "represented_spend", "certain") == [
        (2, 1, 2.0, False),
        (6, 1, 2.0, True),
        (7, 2, 4.0, True),
    ]


@pytest.mark.parametrize(
    "draws, start, most_pennies",
    [
        (7, 0, 5),
        (1000, 0.999, 3),
        (50, Fraction(1, 3), 10**18 - 1),
        (9, 0.1 + 0.2, 10**18 - 1),
    ],
)
def test_monetary_unit_sample_matches_brute_force(
    spark, configure, draws, start, most_pennies
):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(draws)
    records = sorted(
        (rng.randrange(4), id_, rng.randint(1, most_pennies)) for id_ in range(1, 200)
    )
    running_totals = list(accumulate(pennies for *_, pennies in records))
    offsets = (
        (k + Fraction(str(start))) * running_totals[-1] // draws for k in range(draws)
    )
    expected = Counter(
        records[bisect_right(running_totals, offset)][1] for offset in offsets
    )
    payments = [
        payment(Decimal(pennies) / 100, day, payment_id=id_)
        for day, id_, pennies in records
    ]
    sample_df = audit_work.monetary_unit_sample(
        create_ledger_df(spark, payments), draws, start
    )
    assert dict(rows(sample_df, "payment_id", "hits")) == expected


@pytest.mark.parametrize("draws, start", [(0, 0.5), (1, 1), (1, -0.1)])
def test_rejects_invalid_sampling_parameters(spark, draws, start):
    with pytest.raises(ValueError, match="at least one draw"):
        audit_work.monetary_unit_sample(create_ledger_df(spark, []), draws, start)
