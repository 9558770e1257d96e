"""Ranks and running totals that avoid single-partition sorts of large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_null_safe, join_lookup
from pursewatch.primitives.storage import materialise

SortOrder = Sequence[Column | str]


def top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Each task emits only its own top rows."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``rank``.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def rank_all(df: DataFrame, order: SortOrder, running: Sequence[str] = ()) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` to a table of any size; ``order`` must have no ties.

    Each column in ``running`` also gets a cumulative sum, ``running_<name>``, and a grand total,
    ``overall_<name>``. Rows are range-partitioned and ranked in parallel, then offset by the
    totals of the preceding partitions.
    """
    partitioned = _partition_by_range(df, order)
    total_exprs = {
        "_rows": "count(*)",
        **{f"_{name}": f"sum({name})" for name in running},
    }
    preceding_window = (
        "OVER (ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    offsets = aggregate(partitioned, ["_slice"], **total_exprs).selectExpr(
        "_slice",
        *(
            f"coalesce(sum({name}) {preceding_window}, 0) AS {name}_before"
            for name in total_exprs
        ),
        *(f"sum(_{name}) OVER () AS overall_{name}" for name in running),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns = {"rank": F.col("_rows_before") + F.row_number().over(running_window)}
    for name in running:
        columns[f"running_{name}"] = F.col(f"_{name}_before") + F.sum(name).over(
            running_window
        )
    ranked = join_lookup(partitioned, offsets, ["_slice"]).withColumns(columns)
    return ranked.drop("_slice", *(f"{name}_before" for name in total_exprs))


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    running: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank`` within groups of any size; the ascending ``order`` must have no ties.

    Each column in ``running`` also gets ``running_<name>``, its cumulative sum within the group
    with nulls as 0. Each column in ``previous`` gets ``previous_<name>``, lagged by one row.
    A large group spans several range partitions. Only a partition's last group can continue into
    the next, so tasks need to share just one summary row per partition.
    """
    partitioned = _partition_by_range(df, [*keys, *order])
    partition_keys = ["_slice", *keys]
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order)
    total_exprs = {
        "rank": "count(*)",
        **{f"running_{name}": f"sum({name})" for name in running},
    }
    last_value_exprs = {
        f"_last_{name}": f"max_by({name}, struct({order_sql}))" for name in previous
    }

    last_group_keys = aggregate(
        partitioned, ["_slice"], _end=f"max(struct({keys_sql}))"
    ).select("_slice", "_end.*")
    last_groups = join_null_safe(
        partitioned, F.broadcast(last_group_keys), partition_keys, "left_semi"
    )
    last_group_stats = aggregate(
        last_groups, partition_keys, **total_exprs, **last_value_exprs
    )
    offset_window = f"OVER (PARTITION BY {keys_sql} ORDER BY _slice)"
    offsets = last_group_stats.selectExpr(
        *keys,
        *last_value_exprs,
        *(f"sum({name}) {offset_window} AS _before_{name}" for name in total_exprs),
        "lead(_slice) OVER (ORDER BY _slice) AS _slice",
    )

    running_window = f"OVER (PARTITION BY _slice, {keys_sql} ORDER BY {order_sql})"
    columns = [
        f"coalesce(_before_{name}, 0) + coalesce({expr} {running_window}, 0) AS {name}"
        for name, expr in total_exprs.items()
    ]
    columns += [
        f"lag({name}, 1, _last_{name}) {running_window} AS previous_{name}"
        for name in previous
    ]
    with_offsets = join_null_safe(
        partitioned.repartition("_slice"), F.broadcast(offsets), partition_keys, "left"
    )
    return with_offsets.selectExpr(*df.columns, *columns)


def _partition_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    # Spark resamples range boundaries for every job, so materialise to keep partition IDs stable.
    return materialise(
        df.repartitionByRange(*order).selectExpr("*", "spark_partition_id() AS _slice")
    )
