"""Distributed file listing that includes the empty and hidden files Spark's sources skip."""

import logging
import re
import uuid
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pursewatch.primitives.shipping import register_module_by_value
from pursewatch.primitives.sizing import get_shuffle_partitions
from pursewatch.primitives.storage import to_qualified_uri, materialise
from pursewatch.sources.tables import create_literal_table

register_module_by_value(__name__)
log = logging.getLogger(__name__)

# ``name`` is the path relative to the root, with a leading slash.
_ENTRY_SCHEMA = (
    "name string, is_folder boolean, modificationTime timestamp, length bigint"
)
_FOLDERS_PER_TASK = 64

Batches = Iterator[pa.RecordBatch]


def can_list(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` is a folder on a filesystem that PyArrow can open."""
    try:
        filesystem, folder = _open_filesystem(to_qualified_uri(spark, root))
        return filesystem.get_file_info(folder).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        log.warning(
            "PyArrow cannot list %s, so empty and hidden files there go unseen.", root
        )
        return False


def list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """List each file's ``path``, ``modificationTime`` and ``length`` as Spark would report them.

    A file is ``hidden`` if any component of its path below ``root`` starts with '_' or '.'.
    Each directory level runs as one job, and only its folder count is returned to the driver.
    """
    root_uri = to_qualified_uri(spark, root)
    list_folders = partial(
        _list_folders, root_uri, to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    )
    folders_df = create_literal_table(spark, [("",)], "name string")
    folder_count = 1
    level_dfs = []
    while folder_count:
        num_partitions = min(
            1 + folder_count // _FOLDERS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        level_dfs.append(
            materialise(
                folders_df.repartition(num_partitions).mapInArrow(
                    list_folders, _ENTRY_SCHEMA
                )
            )
        )
        folders_df = level_dfs[-1].where("is_folder").select("name")
        folder_count = folders_df.count()
    entries_df = reduce(DataFrame.union, level_dfs)
    return entries_df.where(
        ~entries_df.is_folder & entries_df.name.endswith(suffix)
    ).select(
        F.concat(F.lit(_as_spark_path(root_uri)), "name").alias("path"),
        "modificationTime",
        "length",
        entries_df.name.rlike("/[_.]").alias("hidden"),
    )


def with_content(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column to the listed files, dropping unreadable files."""
    root_uri = to_qualified_uri(files_df.sparkSession, root)
    schema = StructType(list(files_df.schema)).add("content", "binary")
    return files_df.repartition("path").mapInArrow(
        partial(_read_files, root_uri), schema
    )


def with_staged_copies(
    files_df: DataFrame, root: str, staging_folder: str
) -> DataFrame:
    """Copy files to ``staging_folder`` under non-hidden names and add the new path as ``copy``.

    Unreadable files are dropped. Files are copied in chunks, and every task attempt uses unique
    file names.
    """
    uris = (
        to_qualified_uri(files_df.sparkSession, path) for path in (root, staging_folder)
    )
    schema = StructType(list(files_df.schema)).add("copy", "string")
    copy_files = partial(_copy_files, *uris)
    repartitioned_df = files_df.repartition(get_shuffle_partitions(files_df), "path")
    return materialise(repartitioned_df.mapInArrow(copy_files, schema))


def _open_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", address))


def _as_spark_path(address: str) -> str:
    return unquote(address).replace(":///", ":/", 1)


def _list_folders(address: str, schema: pa.Schema, batches: Batches) -> Batches:
    filesystem, root = _open_filesystem(address)
    for folder in (name for batch in batches for name in batch["name"].to_pylist()):
        entries = filesystem.get_file_info(
            fs.FileSelector(root + folder, allow_not_found=True)
        )
        columns = [
            [f"{folder}/{entry.base_name}" for entry in entries],
            [entry.type == fs.FileType.Directory for entry in entries],
            # Truncate modification times to milliseconds to match Spark's precision.
            [(entry.mtime_ns or 0) // 10**6 * 1000 for entry in entries],
            [entry.size for entry in entries],
        ]
        yield pa.record_batch(columns, schema=schema)


def _read_files(address: str, batches: Batches) -> Batches:
    filesystem, root = _open_filesystem(address)
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            relative_path = path.removeprefix(_as_spark_path(address))
            try:
                with filesystem.open_input_file(root + relative_path) as file:
                    content = file.read()
            except OSError:
                continue
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def _copy_files(address: str, target_address: str, batches: Batches) -> Batches:
    (source_fs, source_root), (target_fs, target_root) = _open_filesystem(
        address
    ), _open_filesystem(target_address)
    copy_file = partial(
        fs.copy_files, source_filesystem=source_fs, destination_filesystem=target_fs
    )
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            staged_name = f"/{uuid.uuid4().hex}.csv"
            try:
                copy_file(
                    source_root + path.removeprefix(_as_spark_path(address)),
                    target_root + staged_name,
                )
            except OSError:
                continue
            staged_path = pa.array([_as_spark_path(target_address) + staged_name])
            yield batch.slice(row_index, 1).append_column("copy", staged_path)
