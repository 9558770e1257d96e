"""Reads a directory tree of publishers' CSV files into an inbox DataFrame."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.storage import literally, materialise, create_scratch_folder
from pursewatch.sources import listing
from pursewatch.sources.huge_files import read_chunks
from pursewatch.sources.tables import WHOLE_FILE_COLUMNS

# Files up to this size are read by a single task; larger files are split across tasks.
WHOLE_FILE_SETTING = "spark.pursewatch.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 256 << 20

DEFAULT_FILES_PER_BATCH = 10_000

_CSV_GLOB_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
# Unreadable files are skipped by the scan, but remain in ``paths`` for the audit.
_READ_OPTIONS = {
    **_CSV_GLOB_OPTIONS,
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DELIVERED_AT_SQL = "CAST(modificationTime AS timestamp_ntz) AS delivered_at"
_METADATA_COLUMNS = ("path", _DELIVERED_AT_SQL, "length AS size_bytes")


@dataclass(frozen=True)
class DeliveryTree:
    """The readable files in a directory tree (``inbox``) and the ``paths`` of all listed files."""

    inbox: DataFrame
    paths: DataFrame


def read_delivery_tree(
    spark: SparkSession, root: str, processed_df: DataFrame | None = None
) -> DeliveryTree:
    """Recursively read ``*.csv`` files under ``root``, using modification time as delivery time.

    Files of any name and size are read. Those matching ``processed_df`` on ``path`` and
    ``delivered_at`` are excluded, and are never opened if they are older than every new file.
    """
    max_bytes = _whole_file_bytes(spark)
    is_listable = listing.can_list(spark, root)
    time_options = {}
    files_df = (
        listing.list_files(spark, root, ".csv") if is_listable else _scan(spark, root)
    )
    if processed_df is not None:
        metadata_df = files_df.drop("content").selectExpr("*", _DELIVERED_AT_SQL)
        new_files_df = metadata_df.join(
            processed_df, ["path", "delivered_at"], "left_anti"
        )
        files_df = materialise(new_files_df.drop("delivered_at"))
        time_options = _modified_after_options(files_df)
    scanned_df = _scan(spark, root, **time_options)
    small_files_df = scanned_df.filter(f"length BETWEEN 1 AND {max_bytes}")
    if is_listable:
        skipped_df = _find_skipped_files(files_df, scanned_df).filter(
            f"length <= {max_bytes}"
        )
        small_files_df = small_files_df.unionByName(
            listing.with_content(skipped_df, root)
        )
    inbox_df = small_files_df.selectExpr(
        *_METADATA_COLUMNS, *WHOLE_FILE_COLUMNS, "content"
    )
    large_files_df = files_df.filter(f"length > {max_bytes}")
    if not large_files_df.isEmpty():
        inbox_df = inbox_df.unionByName(
            _read_in_chunks(
                large_files_df.selectExpr(*_METADATA_COLUMNS),
                literally(root),
                **time_options,
            )
        )
        if is_listable:
            inbox_df = _add_hidden_file_chunks(
                inbox_df, _find_skipped_files(large_files_df, scanned_df), root
            )
    if processed_df is not None:
        inbox_df = join_lookup(inbox_df, files_df.select("path"), ["path"], "left_semi")
    return DeliveryTree(inbox_df, files_df.selectExpr(*_METADATA_COLUMNS))


def stream_delivery_tree(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream that ingests each new file once, regardless of its modification time.

    Every file has a metadata-only row, produced without reading its content. Use ``as_tree`` to
    convert a micro-batch to a ``DeliveryTree``.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    max_files = files_per_batch or DEFAULT_FILES_PER_BATCH
    files_df = reader.load(
        literally(root),
        **_READ_OPTIONS,
        maxFileAge="36500d",
        maxFilesPerTrigger=max_files,
    )
    small_files_df = files_df.filter(f"length <= {_whole_file_bytes(spark)}")
    return small_files_df.selectExpr(
        *_METADATA_COLUMNS, *WHOLE_FILE_COLUMNS, "content", "false AS unread"
    ).union(files_df.selectExpr(*_METADATA_COLUMNS, *WHOLE_FILE_COLUMNS, "X''", "true"))


def as_tree(batch_df: DataFrame) -> DeliveryTree:
    """Convert a ``stream_delivery_tree`` micro-batch, or any other inbox, to a ``DeliveryTree``."""
    if "unread" not in batch_df.columns:
        return DeliveryTree(
            batch_df, batch_df.filter("records_before = 0").select("path")
        )
    spark = batch_df.sparkSession
    files_df = batch_df.filter("unread")
    inbox_df = batch_df.filter("NOT unread").drop("unread")
    large_files_df = files_df.filter(f"size_bytes > {_whole_file_bytes(spark)}")
    # This collect is bounded by the number of files in the micro-batch.
    if paths := [
        literally(file.path) for file in large_files_df.select("path").collect()
    ]:
        inbox_df = inbox_df.unionByName(_read_in_chunks(large_files_df, paths))
    return DeliveryTree(inbox_df, files_df.select("path"))


def read_files_skipped_by_stream(
    spark: SparkSession, root: str, processed_df: DataFrame
) -> DeliveryTree:
    """Read the empty and hidden files that streams skip, excluding paths in ``processed_df``."""
    scanned_df = _scan(spark, root)
    if listing.can_list(spark, root):
        skipped_df = _find_skipped_files(
            listing.list_files(spark, root, ".csv"), scanned_df
        )
        files_df = materialise(skipped_df.join(processed_df, "path", "left_anti"))
        small_files_df = listing.with_content(
            files_df.filter(f"length <= {_whole_file_bytes(spark)}"), root
        )
    else:
        files_df = small_files_df = scanned_df.limit(0)
    inbox_df = small_files_df.selectExpr(
        *_METADATA_COLUMNS, *WHOLE_FILE_COLUMNS, "content"
    )
    large_files_df = files_df.filter(f"length > {_whole_file_bytes(spark)}")
    return DeliveryTree(
        _add_hidden_file_chunks(inbox_df, large_files_df, root), files_df.select("path")
    )


def _scan(spark: SparkSession, root: str, **options: str) -> DataFrame:
    return spark.read.load(literally(root), "binaryFile", **_READ_OPTIONS, **options)


def _modified_after_options(files_df: DataFrame) -> dict[str, str]:
    """Return reader options that skip files older than the oldest file in ``files_df``."""
    min_mtime_sql = "coalesce(unix_seconds(min(modificationTime)), unix_timestamp())"
    cutoff = datetime.fromtimestamp(
        files_df.selectExpr(min_mtime_sql).first()[0] - 1, UTC
    )
    return {"modifiedAfter": f"{cutoff:%Y-%m-%dT%H:%M:%S}", "timeZone": "UTC"}


def _find_skipped_files(files_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    candidates_df = files_df.filter("hidden OR length = 0").drop("hidden")
    return candidates_df.join(
        scanned_df.filter("length > 0").select("path"), "path", "left_anti"
    )


def _read_in_chunks(
    large_files_df: DataFrame, paths: str | list[str], **options: str
) -> DataFrame:
    spark = large_files_df.sparkSession
    # Do not ignore read errors here, as that could silently drop part of a file.
    reader = spark.read.options(**_CSV_GLOB_OPTIONS, **options)
    chunks_df = read_chunks(reader, paths, _whole_file_bytes(spark))
    return join_lookup(
        chunks_df, large_files_df.select("path", "delivered_at", "size_bytes"), ["path"]
    )


def _add_hidden_file_chunks(
    inbox_df: DataFrame, large_files_df: DataFrame, root: str
) -> DataFrame:
    """Append chunks of large hidden files, which Spark can only split via staged copies."""
    if large_files_df.isEmpty():
        return inbox_df
    staging_folder = create_scratch_folder(inbox_df.sparkSession)
    staged_df = listing.with_staged_copies(
        large_files_df.selectExpr(*_METADATA_COLUMNS), root, staging_folder
    )
    chunks_df = _read_in_chunks(
        staged_df.withColumn("path", staged_df["copy"]), literally(staging_folder)
    )
    path_lookup_df = staged_df.select("copy", "path")
    remapped_df = join_lookup(
        chunks_df.withColumnRenamed("path", "copy"), path_lookup_df, ["copy"]
    )
    return inbox_df.unionByName(remapped_df.drop("copy"))


def _whole_file_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))
