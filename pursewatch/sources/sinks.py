"""Writers for published results. Each overwrites only its own previous output."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pursewatch.primitives.storage import (
    SUCCESS_MARKER_OPTIONS,
    claim,
    exists,
    literally,
    read_table,
    run_concurrently,
)
from pursewatch.sources.tables import create_literal_table

# Use standard CSV instead of Spark's default dialect: quotes are doubled and fields are not trimmed.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fields may contain line breaks, so files are not splittable and each is read by a single task.
CSV_ROWS_PER_FILE = 100_000


def write_table(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as Parquet and return the stored table."""
    _create_overwrite_writer(frame, folder).parquet(folder)
    return read_table(frame.sparkSession, folder, frame.schema)


def write_tables(
    dfs_by_name: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<folder>/<name>``, and return the stored tables."""
    write_tasks = [
        partial(write_table, df, f"{folder}/{name}") for name, df in dfs_by_name.items()
    ]
    spark = next(iter(dfs_by_name.values())).sparkSession
    return dict(zip(dfs_by_name, run_concurrently(spark, *write_tasks), strict=True))


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write ``frame`` as UTF-8 CSV files with headers. Empty input writes only the header."""
    writer = _create_overwrite_writer(frame, folder).option(
        "maxRecordsPerFile", CSV_ROWS_PER_FILE
    )
    writer.options(**_CSV_DIALECT, emptyValue="").csv(folder)


def write_partitioned_csv(
    frame: DataFrame, folder: str, partition_column: str, sort_columns: Sequence[str]
) -> None:
    """Write all columns as CSV, in one ``pack=<value>`` partition per ``partition_column`` value.

    Every file is sorted by ``sort_columns``. Partitions that no longer have rows are removed.
    """
    sorted_df = frame.withColumn("pack", F.col(partition_column)).sortWithinPartitions(
        "pack", *sort_columns
    )
    writer = _create_overwrite_writer(sorted_df, folder).partitionBy("pack")
    writer.options(**_CSV_DIALECT, emptyValue="").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output. CSV cannot distinguish null strings from '', so both become ''."""
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(literally(folder)).fillna("")


def write_json(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as JSON Lines, omitting null fields, and return the stored rows."""
    _create_overwrite_writer(frame, folder).json(folder, ignoreNullFields=True)
    return frame.sparkSession.read.schema(frame.schema).json(
        literally(folder), mode="FAILFAST"
    )


def write_text(frame: DataFrame, folder: str, split_by: Sequence[str] = ()) -> None:
    """Write the ``text`` column as plain text, partitioned by ``split_by``."""
    _create_overwrite_writer(frame.select(*split_by, "text"), folder).partitionBy(
        *split_by
    ).text(folder)


def append_batch(
    frame: DataFrame, folder: str, batch_id: int, split_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a Parquet table. A replayed batch overwrites its own partitions."""
    writer = _create_overwrite_writer(
        frame.withColumn("batch", F.lit(batch_id)), folder
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        folder, partitionBy=[*split_by, "batch"]
    )


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all batches written by ``append_batch``, or return an empty DataFrame if none exist."""
    empty_df = create_literal_table(spark, [], schema)
    if not exists(spark, folder):
        return empty_df
    return read_table(spark, folder, schema).selectExpr(*empty_df.columns)


def _create_overwrite_writer(frame: DataFrame, folder: str) -> DataFrameWriter:
    claim(frame.sparkSession, folder)
    writer = frame.write.options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    return writer.mode("overwrite")
