"""Shared DataFrame helpers for document keys, materialisation and skew handling."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursewatch.primitives.sizing import get_shuffle_partitions
from pursewatch.primitives.storage import materialise, materialise_result

TEXT_EXPR = "coalesce(text, '')"
TEXT_BYTES_EXPR = f"binary({TEXT_EXPR})"

# Identifies a document across scans. The hash only distinguishes rows that share an id.
DOCUMENT_KEY_EXPR = f"struct(doc_id AS doc_id, xxhash64({TEXT_EXPR}) AS variant)"

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMPRESSION_OPTIONS = {"compression": "zstd"}
_FEWEST_HOT_VALUES, _MOST_HOT_VALUES = 200, 20_000


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialise(df, _COMPRESSION_OPTIONS)


def store_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``build_df`` like ``store``, and delete its intermediate tables."""
    with _shuffle_cleanup_enabled(spark):
        return materialise_result(spark, build_df, _COMPRESSION_OPTIONS)


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with any input column."""
    return f"work_{uuid.uuid4().hex}"


def join_on_document_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``lookup_df``, which must have one row per ``document`` key."""
    key_col = temp_column_name()
    lookup_df = lookup_df.withColumnRenamed("document", key_col)
    keyed_df = docs.drop(*lookup_df.columns).withColumn(
        key_col, F.expr(DOCUMENT_KEY_EXPR)
    )
    return keyed_df.join(lookup_df, key_col, "left").drop(key_col)


def filter_by_document_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` key in ``keys_df``.

    Rows with the same id and text are ordered by their other columns, and the first is kept.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    order_cols = [f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.struct(*order_cols).cast("string")
    )
    return (
        docs.withColumn(key_col, F.expr(DOCUMENT_KEY_EXPR))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(keys_df.select(F.col("document").alias(key_col)), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def find_hot_keys(rows: DataFrame, column: str, count_threshold: int) -> list[int]:
    """Return ``column`` values that would each fill a partition and exceed ``count_threshold`` rows.

    Counts come from a bounded-size sketch, so use them to choose a plan, never to decide a result.
    """
    top_k = min(max(get_shuffle_partitions(rows), _FEWEST_HOT_VALUES), _MOST_HOT_VALUES)
    sketch_expr = f"approx_top_k({column}, {top_k}, {10 * top_k})"
    total_rows, top_values = rows.selectExpr("count(*)", sketch_expr).first()
    return [
        value
        for value, count in top_values
        if count * top_k > total_rows and count > count_threshold
    ]


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregations: tuple[str, str]
) -> DataFrame:
    """Add group aggregates, such as ``size=("sum", "copies")``, to each ``document`` row.

    Supports ``sum``, ``min`` and ``max``. Both the aggregation and the join back are salted to
    avoid skew, so combining a group's partial aggregates needs only one row per salt.
    """
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64(document), {get_shuffle_partitions(rows)}) AS salt"
    )
    partials_df = salted_df.groupBy(*keys, "salt").agg(
        *(
            F.expr(f"{function}({value}) AS {name}")
            for name, (function, value) in aggregations.items()
        )
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    final_exprs = [
        f"{function}({name}) {over_clause} AS {name}"
        for name, (function, _) in aggregations.items()
    ]
    return salted_df.join(
        partials_df.selectExpr(*keys, "salt", *final_exprs), [*keys, "salt"]
    ).drop("salt")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, which otherwise waits for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
