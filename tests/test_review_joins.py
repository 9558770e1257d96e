"""Tests for joining review verdicts to payments without shuffling the rest of the ledger."""

import re
from datetime import timedelta

import pytest

from pursewatch import schemas
from pursewatch.operators import verdicts
from pursewatch.primitives import joins
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.sources.tables import create_literal_table
from tests.builders import NOON, create_ledger_df, payment, rows


@pytest.mark.parametrize(
    "limit", [0, joins.DEFAULT_BROADCAST_BYTES], ids=["many", "few"]
)
def test_payments_are_broadcast_joined_before_any_shuffle(
    spark, configure, capsys, limit
):
    configure(
        {
            joins.BROADCAST_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    reviews_df = create_literal_table(
        spark, [(1, 2, "IT", NOON), (2, None, "Legal", NOON)], schemas.REVIEWS_SCHEMA
    )
    labelled_df = verdicts.with_labels(
        create_ledger_df(spark, 3 * [payment()]), reviews_df, "left"
    )
    labelled_df.explain()
    plan = capsys.readouterr().out
    scan_parent_nodes = re.findall(r"- (\w+) .*\n.*LocalTableScan .*description", plan)
    assert set(scan_parent_nodes) == {"BroadcastHashJoin"}
    assert rows(labelled_df, "payment_id", "label") == [(1, None), (2, "IT"), (3, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(
    spark, configure, monkeypatch, how
):
    configure({joins.BROADCAST_SETTING: "0"})
    monkeypatch.setattr(joins, "_MOST_WORDS", 2)
    large_df = create_literal_table(
        spark, [(key,) for key in (None, 7, *range(300))], "key int"
    )
    lookup_rows = [(key, str(key)) for key in (None, 7, 2**40, *range(0, 400, 7))]
    lookup_df = create_literal_table(spark, lookup_rows, "key bigint, name string")
    actual_rows = rows(joins.join_sparse(large_df, lookup_df, ["key"], how))
    assert (
        actual_rows
        == rows(joins.join_null_safe(large_df, lookup_df, ["key"], how))
        != []
    )


def test_align_writes_exactly_the_changed_rows(spark, tmp_path):
    schema = "key int, one string, other string, moment timestamp_ntz"
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"])
    initial_rows = [(key, "a", None, NOON) for key in (None, 1, 2, 3, 4)]
    table.align(create_literal_table(spark, initial_rows, schema))
    target_rows = [
        (None, "a", "", NOON),
        (1, None, "a", NOON),
        (2, "a", None, NOON + timedelta(microseconds=1)),
        (3, "a", None, NOON),
    ]
    table.align(create_literal_table(spark, target_rows, schema))
    assert rows(table.read()) == target_rows
    changes_df = spark.read.parquet(str(tmp_path / "table" / "*-changes"))
    assert rows(changes_df, "key", "_deleted") == [
        (None, False),
        (1, False),
        (2, False),
        (4, True),
    ]
