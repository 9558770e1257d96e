"""Shared storage for intermediate tables and default output locations."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from pathlib import Path
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pursewatch.primitives.sizing import estimate_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Write options that force a _SUCCESS marker regardless of the cluster's defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_CHEAP_BYTES = 8 << 20

# Thread-local Spark property, inherited by the worker threads of ``run_concurrently``.
_SCRATCH_PROPERTY = "pursewatch.scratch"

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="pursewatch-")).as_uri())
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique folder path in shared storage."""
    return f"{get_shared_folder(spark)}/pursewatch/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = generate_folder_path(spark, "scratch")
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def literally(location: str) -> str:
    """Escape glob characters in ``location`` so that Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves the same way on all nodes and outside Spark."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def read_table(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(literally(folder))


def materialise(df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    The table survives executor loss, truncates lineage and gives the optimizer an accurate size.
    It is deleted when the enclosing ``own_scratch`` block exits, or otherwise on application exit.
    """
    return _materialise(df.sparkSession, lambda: df, options, nullcontext())


def materialise_result(
    spark: SparkSession,
    plan: Callable[[], DataFrame],
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Materialise the result of ``plan`` and delete its intermediate tables."""
    return _materialise(spark, plan, options, own_scratch(spark))


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope whose materialised tables are deleted on exit."""
    sc = spark.sparkContext
    folder = generate_folder_path(spark, "scratch")
    outer_folder = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, outer_folder)
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)


def materialise_if_expensive(df: DataFrame) -> DataFrame:
    """Materialise a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if estimate_bytes(df) <= _CHEAP_BYTES else materialise(df)


def materialise_all(
    spark: SparkSession, *plans: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialise independent tables concurrently; building one may itself run jobs."""
    return run_concurrently(
        spark, *(lambda plan=plan: materialise(plan()) for plan in plans)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of folders directly under ``parent`` that have a ``_SUCCESS`` marker."""
    file_system, pattern = _get_filesystem_and_path(
        spark, f"{literally(parent)}/*/_SUCCESS"
    )
    markers = file_system.globStatus(pattern) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file at ``location`` if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.createNewFile(path)


def write_metadata(spark: SparkSession, location: str, value: object) -> None:
    """Write a small value, such as a job's progress, to a JSON file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(json.dumps(value).encode())


def read_metadata(spark: SparkSession, location: str) -> object:
    """Return the value saved by ``write_metadata``, or None if it is missing or incomplete."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return None
    try:
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())
    except (Py4JJavaError, ValueError):
        return None


def claim(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` as an output of this library; raise if it is unmarked and not empty.

    Only marked folders are overwritten, so a mistyped path cannot destroy unrelated data.
    The marker file is stored next to the folder so that it survives an interrupted write.
    """
    file_system, path = _get_filesystem_and_path(spark, folder)
    marker_path = f"{folder}/../.{path.getName()}.pursewatch"
    if exists(spark, marker_path):
        return
    if file_system.exists(path) and file_system.listStatusIterator(path).hasNext():
        raise FileExistsError(
            f"{folder} holds files that no job of this library wrote."
        )
    touch(spark, marker_path)


def fingerprint(spark: SparkSession, *locations: str) -> str:
    """Hash file paths, sizes and modification times to detect changes without opening any file."""
    files = spark.read.load(
        list(map(literally, locations)), "binaryFile", recursiveFileLookup=True
    )
    metadata_hash = "xxhash64(path, length, modificationTime)"
    return files.selectExpr(f"hex(coalesce(bit_xor({metadata_hash}), 0))").first()[0]


def _materialise(
    spark: SparkSession,
    plan: Callable[[], DataFrame],
    options: dict[str, str] | None,
    meanwhile: AbstractContextManager,
) -> DataFrame:
    scratch_folder = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    folder = (
        f"{scratch_folder}/{uuid.uuid4().hex}"
        if scratch_folder
        else generate_folder_path(spark, "scratch")
    )
    with meanwhile:
        df = plan()
        df.write.options(**(options or {})).parquet(folder)
    if not scratch_folder:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.deleteOnExit(path)
    return read_table(spark, folder, df.schema)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
