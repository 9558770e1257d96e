"""Reads the tables in a data directory using their declared schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pursewatch import schemas
from pursewatch.primitives.storage import exists, fingerprint, literally, read_table
from pursewatch.sources.keyed_table import KeyedTable

# Default chunk metadata for an inbox row that holds a whole file.
WHOLE_FILE_COLUMNS = ("0L AS records_before", "0 AS widest")

# Later deliveries go in a separate table, because a single-file table cannot be appended to.
ADDED_FILES = "added_files"

_STORED_FILES_SCHEMA = f"{schemas.SPEND_FILES_SCHEMA}, {schemas.FILE_CHUNKS_SCHEMA}"


@dataclass
class Tables:
    """Access to tables stored at ``<data_dir>/<name>.parquet``, as one file or a folder of files.

    Once deliveries have been merged into ``<data_dir>/ledger``, payments are read from that table.
    """

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def version(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the named tables changes."""
        ledger_paths = (
            [self._merged.folder]
            if "payments" in names and self._merged.exists()
            else []
        )
        return fingerprint(self.spark, *map(self.path, names), *ledger_paths)

    @cached_property
    def payments(self) -> DataFrame:
        """The payments ledger, with one row per published line."""
        return self._merged.read() if self._merged.exists() else self.first_load

    @cached_property
    def first_load(self) -> DataFrame:
        """The initial load of the ledger, before any deliveries were merged."""
        return self._read("payments", schemas.PAYMENTS_SCHEMA)

    @cached_property
    def inbox(self) -> DataFrame:
        """Delivered files with their path, delivery time, content and size."""
        files_df = self._read("spend_files", _STORED_FILES_SCHEMA)
        if exists(self.spark, self.path(ADDED_FILES)):
            files_df = files_df.union(self._read(ADDED_FILES, _STORED_FILES_SCHEMA))
        return as_inbox(files_df)

    @cached_property
    def reviews(self) -> DataFrame:
        """Categories that analysts assigned to reviewed payments."""
        return self._read("category_reviews", schemas.REVIEWS_SCHEMA)

    @cached_property
    def layouts(self) -> DataFrame:
        """The CSV headers that each known department uses."""
        return self._read("department_layouts", schemas.LAYOUTS_SCHEMA)

    @cached_property
    def lookup(self) -> DataFrame:
        """Lookup table mapping department and expense type to a category."""
        return self._read("expense_type_rules", schemas.LOOKUP)

    @cached_property
    def keywords(self) -> DataFrame:
        """Keywords with their category and its priority."""
        return self._read("category_keywords", schemas.KEYWORDS_SCHEMA)

    @cached_property
    def thresholds(self) -> DataFrame:
        """The high-payment threshold for each department."""
        return self._read("payment_thresholds", schemas.THRESHOLDS_SCHEMA)

    @cached_property
    def rule_edits(self) -> DataFrame:
        """Pending changes to the lookup table."""
        return self._read("rule_edits", schemas.RULE_EDITS_SCHEMA)

    def payment_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the ``payments`` table as a stream that ingests each new Parquet file once."""
        return self._stream("payments", schemas.PAYMENTS_SCHEMA, files_per_batch)

    def inbox_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the inbox as a stream that ingests each new Parquet file once."""
        return as_inbox(
            self._stream(
                f"spend_files,{ADDED_FILES}", _STORED_FILES_SCHEMA, files_per_batch
            )
        )

    @property
    def _merged(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.data_dir}/ledger",
            schemas.PAYMENTS_SCHEMA,
            ["payment_id"],
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    def _stream(
        self, names: str, schema: str, files_per_batch: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob matching one.
        return reader.parquet(f"{literally(self.data_dir)}/{{{names}}}.parquet")


def as_inbox(files_df: DataFrame) -> DataFrame:
    """Normalise a table of ``path``, ``delivered_at`` and ``content`` to the inbox schema.

    A row represents a whole file unless its chunk metadata columns are populated.
    """
    if "widest" not in files_df.columns:
        return files_df.selectExpr(
            "*", "bigint(octet_length(content)) AS size_bytes", *WHOLE_FILE_COLUMNS
        )
    size_bytes = F.coalesce("size_bytes", F.octet_length("content"))
    return files_df.withColumn("size_bytes", size_bytes).fillna(
        0, ["records_before", "widest"]
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from ``rows``, via Arrow so that the optimizer knows its size."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
