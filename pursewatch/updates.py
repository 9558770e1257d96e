"""Incrementally merge new deliveries into a stored ledger and refresh its derived outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pursewatch import schemas
from pursewatch.operators import ingest, republication, statistics
from pursewatch.operators.categories import classify
from pursewatch.operators.intake import IntakeLog
from pursewatch.primitives.storage import fingerprint, own_scratch, run_concurrently
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.sources.sinks import write_csv, write_json, write_table
from pursewatch.sources.tables import Tables, create_literal_table


@dataclass(frozen=True)
class StoredLedger:
    """The ``ledger`` table in ``folder``, using the initial payments and rules from ``tables``.

    Merges are atomic: an interrupted merge leaves the previous version usable and can be
    completed by rerunning it. Payment IDs are stable and never reused.
    """

    tables: Tables
    folder: str

    def read(self) -> DataFrame:
        """Return the current rows, with ``delivery_path`` and ``record_no`` set for delivered rows."""
        return self._table.read()

    def classified(self) -> DataFrame:
        """Return the current rows with the category and tier assigned by the rules."""
        return classify(self.read(), self.tables.lookup, self.tables.keywords)

    def merge(self, inbox: DataFrame) -> republication.Deliveries:
        """Parse unprocessed files, merge them into the ledger and return all deliveries to date."""
        tables = self.tables
        intake_log = self._log
        ledger = self._table
        source_paths = tables.path("payments"), tables.path("department_layouts")
        intake_count, source_fingerprint = run_concurrently(
            tables.spark,
            lambda: intake_log.take_in(inbox, tables.layouts, tables.first_load),
            lambda: fingerprint(tables.spark, *source_paths),
        )
        deliveries = intake_log.deliveries()
        applied_count = intake_log.applied("ledger", source_fingerprint)
        if applied_count is None or not ledger.exists():
            ledger.replace(republication.merge(tables.first_load, deliveries))
        elif applied_count < intake_count:
            changes = republication.merge_changes(
                ledger.read(), deliveries.since(applied_count)
            )
            ledger.upsert(changes, delete_where="withdrawn")
        intake_log.mark_applied("ledger", source_fingerprint, intake_count)
        return deliveries

    def update(
        self,
        inbox: DataFrame,
        detect_anomalies: bool = True,
        found: DataFrame | None = None,
    ) -> None:
        """Merge new deliveries, then overwrite ``audit``, ``anomalies`` and ``statistics``.

        The audit covers all files processed to date and marks any other ``path`` in ``found`` as
        unreadable. If ``detect_anomalies`` is false, the anomalies output is empty and the
        statistics report none. An empty ledger produces no statistics.
        """
        spark = self.tables.spark
        with own_scratch(spark):
            self.merge(inbox)
            audit = self._log.audit()
            if found is not None:
                audit = ingest.add_unreadable_files(audit, found)
            run_concurrently(
                spark,
                lambda: write_table(audit, f"{self.folder}/audit"),
                lambda: self._publish(detect_anomalies),
            )

    def _publish(self, detect_anomalies: bool) -> None:
        spark = self.tables.spark
        payments = self.classified()
        thresholds = self.tables.thresholds
        aggregates, anomalies = None, create_literal_table(
            spark, [], schemas.ANOMALIES_SCHEMA
        )
        if self.read().select("payment_id").isEmpty():
            document = spark.range(0)
        else:
            if detect_anomalies:
                aggregates, anomalies = statistics.compute_aggregates_and_anomalies(
                    payments, thresholds
                )
            document = statistics.build_document(payments, anomalies, digest=aggregates)
        run_concurrently(
            spark,
            lambda: write_csv(anomalies, f"{self.folder}/anomalies"),
            lambda: write_json(document, f"{self.folder}/statistics"),
        )

    @property
    def _log(self) -> IntakeLog:
        return IntakeLog(self.tables.spark, f"{self.folder}/intake")

    @property
    def _table(self) -> KeyedTable:
        spark = self.tables.spark
        schema = republication.MERGED_LEDGER_SCHEMA
        return KeyedTable(spark, f"{self.folder}/ledger", schema, ["payment_id"])
