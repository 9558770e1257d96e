"""Regression tests for the physical plan properties that jobs rely on to scale."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from pursewatch.operators import ingest, reports
from pursewatch.plans.catalogue import get_jobs
from pursewatch.primitives import storage
from pursewatch.primitives.joins import BROADCAST_SETTING, join_lookup
from pursewatch.primitives.sizing import estimate_bytes
from pursewatch.sources.tables import Tables


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of(spark, samples, explained):
    return lambda name: explained(get_jobs()[name](spark, str(samples / "sf0.001")))


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "classify_payments",
        "classify_keywords_only",
        "whole_word_reclassification",
        "high_payments",
    ],
)
def test_rules_are_applied_without_shuffle_or_python_udf(plan_of, name):
    assert set(parse_plan_operators(plan_of(name))) <= {
        "Scan",
        "Filter",
        "Project",
        "Generate",
        "BroadcastExchange",
        "BroadcastHashJoin",
        "AdaptiveSparkPlan",
    }


@pytest.mark.parametrize(
    "name, columns",
    [
        ("monthly_trends", {"date", "amount"}),
        ("top_suppliers", {"supplier", "amount"}),
        ("duplicate_patterns", {"department", "supplier", "amount", "date"}),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.+)", plan_of(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


@pytest.mark.parametrize(
    "read",
    [partial(ingest.load_lines, piece_bytes=100), ingest.check_headers],
    ids=["all", "head"],
)
def test_content_is_scanned_once_and_joined_to_layouts_before_parsing(
    spark, samples, explained, read
):
    tables = Tables(spark, str(samples / "sf0.01"))
    plan = explained(read(tables.inbox, tables.layouts))
    assert len(re.findall(r"ReadSchema: .*content", plan)) == 1
    operators = parse_plan_operators(plan)
    assert operators.index("BroadcastHashJoin") < operators.index("MapInArrow")
    assert "Exchange" not in operators


def test_summary_stats_group_by_department_and_supplier_once(
    spark, samples, explained, monkeypatch
):
    def spy_parquet(writer, *args, original=DataFrameWriter.parquet, **kwargs):
        written_dfs.append(writer._df)
        original(writer, *args, **kwargs)

    written_dfs = []
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(storage, "_CHEAP_BYTES", 0)
    get_jobs()["summary_stats_document"](spark, str(samples / "sf0.001"))
    plans = "".join(map(explained, written_dfs))
    assert (
        len(re.findall(r"hashpartitioning\(department#\d+, supplier#\d+, \d+\)", plans))
        == 1
    )
    assert len(re.findall(r"Location: .*/payments.parquet", plans)) == 5


def test_cube_partition_count_scales_with_supplier_count(spark, explained, monkeypatch):
    monkeypatch.setattr(reports, "CUBE_CELLS_PER_TASK", 10, raising=False)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    classified = spark.range(10 * num_tasks).selectExpr(
        "string(id) AS supplier",
        *(f"'one' AS {name}" for name in ("department", "expense_area", "category")),
        "DATE '2024-01-01' AS date",
        "1 AS amount",
    )
    cube = reports.spend_cube(classified)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(supplier#\d+, (\d+)\)", explained(cube)
    )
    assert int(num_partitions) == num_tasks + 1
    assert [row.unique_suppliers for row in cube.collect()] == 16 * [10 * num_tasks]


def test_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.+)", plan_of("recurring_payments")
    )
    assert "GreaterThan(amount,0.00)" in pushed_filters


def test_duplicate_detection_shuffles_once_after_partial_aggregation(plan_of):
    operators = parse_plan_operators(plan_of("duplicate_patterns"))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in parse_plan_operators(plan_of("top_suppliers"))
    assert "WindowGroupLimit" in parse_plan_operators(plan_of("supplier_spend_movers"))


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, samples, explained, configure
):
    payments = Tables(spark, str(samples / "sf0.01")).payments
    suppliers = payments.groupBy("supplier").count()
    assert "BroadcastExchange" in explained(
        join_lookup(payments, suppliers, ["supplier"])
    )
    configure({BROADCAST_SETTING: "10000"})
    assert "BroadcastExchange" not in explained(
        join_lookup(payments, suppliers, ["supplier"])
    )


def test_size_estimate_ignores_filters_and_projections(spark, samples):
    payments = Tables(spark, str(samples / "sf0.01")).payments
    file_size = (samples / "sf0.01" / "payments.parquet").stat().st_size
    assert (
        estimate_bytes(payments.filter("amount < 0").select("payment_id")) == file_size
    )
