"""Track ingested deliveries so that each is parsed and assigned IDs only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pursewatch.operators import ingest
from pursewatch.operators.republication import (
    FILE_KEY,
    Deliveries,
    select_latest_deliveries,
)
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.ranking import rank_all
from pursewatch.primitives.storage import (
    materialise,
    own_scratch,
    read_metadata,
    write_metadata,
)
from pursewatch.schemas import STANDARD_SCHEMA, STANDARD_COLUMNS
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.sources.sinks import append_batch, read_batches

# IDs for delivered lines start from the next multiple of this to avoid colliding with ledger IDs.
ID_RANGE_SIZE = 10**15

_FILES_SCHEMA = """path string, layout bigint, delivered_at timestamp_ntz, department string,
            source_file string, status string, missing_headers string, kept bigint,
            dropped bigint, intake int, ids_before bigint, ids bigint"""
_LINES_SCHEMA = f"path string, delivered_at timestamp_ntz, record_no bigint, {STANDARD_SCHEMA}, batch int"


@dataclass(frozen=True)
class IntakeLog:
    """Log of processed ``files`` with their status and IDs, and each intake batch's ``lines``.

    A file is reparsed only if its department's layout changes, and keeps its IDs even then. A
    batch is committed once its files are recorded, so an interrupted batch is simply rerun.
    """

    spark: SparkSession
    folder: str

    def take_in(self, inbox: DataFrame, layouts: DataFrame, ledger: DataFrame) -> int:
        """Ingest files that are new since the last call and return the total batch count."""
        processed = self._files.read()
        batch_count, last_id = processed.selectExpr(
            "coalesce(max(intake) + 1, 0)", "coalesce(max(ids_before + ids), 0)"
        ).first()
        with own_scratch(self.spark):
            incoming = ingest.with_layout(
                ingest.select_csv_files(inbox), layouts
            ).selectExpr(
                "path",
                "delivered_at",
                "xxhash64(to_json(struct(layout, required))) AS layout",
            )
            pending = materialise(
                incoming.join(processed, ["path", "layout"], "left_anti").distinct()
            )
            count, earliest = pending.selectExpr(
                "count(*)", "string(min(delivered_at))"
            ).first()
            if not count:
                return batch_count
            # The timestamp filter lets the scan skip the content of earlier deliveries.
            recent = inbox.filter(
                F.col("delivered_at") >= F.lit(earliest).cast("timestamp_ntz")
            )
            files = join_lookup(recent, pending.select("path"), ["path"], "left_semi")
            audit_df = self._store_lines(ingest.load_lines(files, layouts), batch_count)
            log_entries = audit_df.join(pending, "path").withColumn(
                "intake", F.lit(batch_count)
            )
            self._files.upsert(
                _assign_id_ranges(
                    log_entries, processed, max(last_id, _get_id_offset(ledger))
                )
            )
        return batch_count + 1

    def deliveries(self) -> Deliveries:
        """Return the latest loaded deliveries, with a stable ``payment_id`` on each line."""
        files = materialise(self._files.read().filter("status = 'loaded'"))
        stored = read_batches(self.spark, f"{self.folder}/lines", _LINES_SCHEMA)
        join_key = ["path", "intake"]
        lines = join_lookup(
            stored.withColumnRenamed("batch", "intake"),
            files.select(*join_key, "ids_before"),
            join_key,
        )
        with_ids = lines.selectExpr(
            "* EXCEPT (ids_before)", "ids_before + record_no AS payment_id"
        )
        return Deliveries(select_latest_deliveries(files), with_ids)

    def audit(self) -> DataFrame:
        """Return each processed file's status, missing headers, and valid and rejected counts."""
        return self._files.read().select(*ingest.AUDIT_KEY, *ingest.AUDIT_COUNTS)

    def applied(self, job: str, inputs_version: str) -> int | None:
        """Return how many batches ``job`` applied to this version of its other inputs, or None."""
        return (read_metadata(self.spark, f"{self.folder}/{job}.json") or {}).get(
            inputs_version
        )

    def mark_applied(self, job: str, inputs_version: str, batch_count: int) -> None:
        write_metadata(
            self.spark, f"{self.folder}/{job}.json", {inputs_version: batch_count}
        )

    @property
    def _files(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/files", _FILES_SCHEMA, ["path"])

    def _store_lines(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's lines and return each file's audit and number of ``records``."""
        file_columns = ("path", "delivered_at", "status", "missing_headers")
        folder = f"{self.folder}/lines"
        append_batch(
            lines.select(*file_columns, "record_no", *STANDARD_COLUMNS),
            folder,
            batch_id,
        )
        schema = f"status string, missing_headers string, {_LINES_SCHEMA}"
        return aggregate(
            read_batches(self.spark, folder, schema).filter(f"batch = {batch_id}"),
            [*ingest.AUDIT_KEY, "source_file"],
            **ingest.AUDIT_COUNTS,
            records="coalesce(max(record_no), 0)",
        )


def _get_id_offset(ledger: DataFrame) -> int:
    max_id = ledger.selectExpr("max(payment_id)").first()[0]
    return (
        0 if max_id is None else (max(max_id, 0) // ID_RANGE_SIZE + 1) * ID_RANGE_SIZE
    )


def _assign_id_ranges(
    files: DataFrame, processed: DataFrame, last_id: int
) -> DataFrame:
    """Set each file's ``ids_before``, reusing its ID range if it fits or allocating a new one."""
    with_ranges = files.join(
        processed.select("path", "ids_before", "ids"), "path", "left"
    )
    id_requests = materialise(
        with_ranges.selectExpr("*", "IF(ids >= records, 0, records) AS needed")
    )
    return rank_all(id_requests, ["path"], running=["needed"]).selectExpr(
        "* EXCEPT (ids_before, ids)",
        f"IF(ids >= records, ids_before, {last_id}L + running_needed - needed) AS ids_before",
        "greatest(ids, records) AS ids",
    )
