"""Tests that large-ledger update optimisations are applied without changing the results."""

import re
from decimal import Decimal

import pytest

from pursewatch import schemas
from pursewatch.operators import anomalies
from pursewatch.primitives.joins import BROADCAST_SETTING
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.sources.tables import create_literal_table
from tests.builders import BASE_DATE, create_ledger_df, payment, rows


@pytest.mark.parametrize("limit", [0, 1000], ids=["many changes", "few changes"])
def test_snapshot_scan_feeds_broadcast_join_before_any_shuffle(
    spark, tmp_path, configure, capsys, limit
):
    schema = "key bigint, value string"
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"])
    table.replace(
        create_literal_table(spark, [(key, "old") for key in (None, 1, 2, 3)], schema)
    )
    table.upsert(
        create_literal_table(spark, [(None, "new"), (1, "new"), (4, "new")], schema)
    )
    table.upsert(
        create_literal_table(spark, [(1, "newer"), (2, "")], schema),
        delete_where="value = ''",
    )
    configure(
        {
            BROADCAST_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    current = table.read()
    current.explain()
    snapshot_scan_parents = re.findall(
        r"- (\w+) .*\n.*FileScan .*0-snapshot", capsys.readouterr().out
    )
    assert set(snapshot_scan_parents) == {"BroadcastHashJoin"}
    assert rows(current) == [(None, "new"), (1, "newer"), (3, "old"), (4, "new")]


def test_unique_payments_below_threshold_skip_series_aggregation(
    spark, configure, monkeypatch
):
    def spy_payment_series(payments, original=anomalies.payment_series):
        input_row_counts.append(payments.count())
        return original(payments)

    unique = [payment(amount) for amount in range(1, 1003)]
    repeated = [
        payment(5, day, supplier=name) for name in (None, "") for day in (0, 7, 90, 200)
    ]
    outside_window = [payment(6, day, supplier="BETA") for day in (0, 8)]
    without_threshold = 2 * [payment(9000, department="Closed")]
    payments = create_ledger_df(
        spark, unique + repeated + outside_window + without_threshold
    )
    thresholds = create_literal_table(
        spark, [("HMRC", Decimal(1000), BASE_DATE)], schemas.THRESHOLDS_SCHEMA
    )
    expected = rows(anomalies.detect_payment_anomalies(payments, thresholds))
    input_row_counts = []
    assert sorted(finding[-1] for finding in expected) == [1, 1, 2, 4, 4]

    configure({BROADCAST_SETTING: "10000"})
    monkeypatch.setattr(anomalies, "payment_series", spy_payment_series)
    assert rows(anomalies.detect_payment_anomalies(payments, thresholds)) == expected
    assert 14 <= sum(input_row_counts) < 50
