"""DataFrame size estimation and repartitioning helpers."""

from pyspark.sql import DataFrame

# Spark assigns at least this many bytes to a scan task, even if that leaves cores idle.
_MIN_SCAN_BYTES = 4 << 20
_MIN_TASK_BYTES = 512 << 10


def estimate_bytes(df: DataFrame) -> int:
    """Return the larger of the total input size of ``df`` and the optimizer's output estimate.

    This is conservative: filters, projections and aggregations are not assumed to reduce the size.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    inputs = [leaves.apply(index) for index in range(leaves.size())]
    result_bytes, *input_bytes = (
        int(str(node.stats().sizeInBytes())) for node in [plan, *inputs]
    )
    return max(result_bytes, sum(input_bytes))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before work that is expensive relative to its input size.

    Spark does not coalesce these partitions, so their count is capped based on the input size.
    """
    # A single partition does not count as hash-partitioned, so every join would shuffle it again.
    num_partitions = 2 + estimate_bytes(df) // _MIN_TASK_BYTES
    return df.repartition(min(num_partitions, get_shuffle_partitions(df)), *keys)


def repartition_by_row_count(
    df: DataFrame, rows_per_partition: int, *keys: str
) -> DataFrame:
    """Repartition a materialised table by ``keys``, targeting at most ``rows_per_partition``.

    Spark sizes partitions by shuffle bytes, which is too coarse for operations that explode rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, df.count() // rows_per_partition + 1), *keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelise expensive work. Large inputs are left unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_bytes(df)
    if 2 * _MIN_TASK_BYTES <= size_bytes < cores * _MIN_SCAN_BYTES // 2:
        return df.repartition(min(cores, size_bytes // _MIN_TASK_BYTES))
    return df
