"""Merging of new deliveries into the ledger, where republished files replace earlier versions.

Files are keyed by department and base name. The inbox retains every delivery, so results depend
only on what was delivered, not on processing order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pursewatch.operators import ingest
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.storage import materialise
from pursewatch.schemas import PAYMENTS_SCHEMA, STANDARD_COLUMNS

FILE_KEY = ("department", "source_file")
TRANSACTION_KEY = (*FILE_KEY, "transaction_number", "supplier", "date")
MERGED_LEDGER_SCHEMA = f"{PAYMENTS_SCHEMA}, delivery_path string, record_no bigint"


@dataclass(frozen=True)
class Deliveries:
    """The latest loaded delivery per file key, and all ``lines``, including superseded ones.

    Both DataFrames include the delivery's ``path`` and the ``intake`` batch number that parsed it.
    """

    files: DataFrame
    lines: DataFrame

    @property
    def payments(self) -> DataFrame:
        """Valid payments from the latest deliveries. A delivery may contain none."""
        join_key = ["path", "intake"]
        return join_lookup(
            self.lines.filter(ingest.VALID_CONDITION),
            self.files.select(join_key),
            join_key,
        )

    def since(self, min_intake: int) -> "Deliveries":
        """Return the deliveries from intake ``min_intake`` onwards."""
        intake_filter = f"intake >= {min_intake}"
        return Deliveries(
            self.files.filter(intake_filter), self.lines.filter(intake_filter)
        )

    def replaced_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose file key matches a delivered file."""
        return join_lookup(df, self.files.select(*FILE_KEY), FILE_KEY, "left_semi")

    def replace_in(self, df: DataFrame, replacement: DataFrame) -> DataFrame:
        """Replace rows for delivered files with ``replacement``, keeping the columns of ``df``."""
        unchanged_rows = join_lookup(
            df, self.files.select(*FILE_KEY), FILE_KEY, "left_anti"
        )
        return unchanged_rows.union(replacement.selectExpr(*df.columns))


def select_latest_deliveries(files: DataFrame) -> DataFrame:
    """Select the latest loaded delivery per file key, ignoring rejected deliveries.

    Ties are broken by the greatest path, then the greatest intake.
    """
    latest_expr = "max(struct(delivered_at, path, intake))"
    loaded_files = files.filter("status = 'loaded'")
    return materialise(
        aggregate(loaded_files, FILE_KEY, winner=latest_expr).select(
            *FILE_KEY, "winner.*"
        )
    )


def load_republished_deliveries(
    inbox: DataFrame, layouts: DataFrame, ledger: DataFrame
) -> Deliveries:
    """Load deliveries of files already in the ledger. Other files are not parsed."""
    ledger_file_keys = ledger.select(*FILE_KEY).distinct()
    files = join_lookup(
        ingest.select_csv_files(inbox), ledger_file_keys, FILE_KEY, "left_semi"
    ).select(inbox.columns)
    columns = (
        "path",
        "delivered_at",
        "status",
        "record_no",
        *TRANSACTION_KEY,
        "amount",
    )
    lines = materialise(
        ingest.load_lines(files, layouts).selectExpr(*columns, "0 AS intake")
    )
    return Deliveries(select_latest_deliveries(lines), lines)


def merge(ledger: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Replace all ledger rows for each delivered file, even if its new version has no rows.

    Delivered lines carry their own ``payment_id``, so the merge is idempotent. Ledger rows are
    filtered by file without a shuffle as long as the file list fits in memory.
    """
    if "delivery_path" not in ledger.columns:
        ledger = ledger.selectExpr(
            "*", "string(NULL) AS delivery_path", "bigint(NULL) record_no"
        )
    return deliveries.replace_in(ledger, _as_ledger_rows(deliveries))


def merge_changes(merged: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Return the inserts and deletes for a merged ledger, with deletes flagged as ``withdrawn``."""
    latest_paths = deliveries.files.selectExpr(*FILE_KEY, "path AS winner")
    superseded = join_lookup(merged, latest_paths, FILE_KEY).filter(
        "NOT delivery_path <=> winner"
    )
    return superseded.selectExpr(*merged.columns, "true AS withdrawn").unionByName(
        _as_ledger_rows(deliveries).selectExpr("*", "false AS withdrawn")
    )


def summarise_merge(
    before: DataFrame, after: DataFrame, deliveries: Deliveries
) -> DataFrame:
    """Return the merge action (replaced, added or kept), row counts and spend per file key."""
    combined = (
        before.selectExpr(*FILE_KEY, "'before' AS side", "amount")
        .union(after.selectExpr(*FILE_KEY, "'after'", "amount"))
        .union(deliveries.files.selectExpr(*FILE_KEY, "'delivered'", "NULL"))
    )
    return aggregate(
        combined,
        FILE_KEY,
        action="""CASE WHEN count_if(side = 'delivered') = 0 THEN 'kept'
                       WHEN count_if(side = 'before') = 0 THEN 'added'
                       ELSE 'replaced' END""",
        rows_before="count_if(side = 'before')",
        rows_after="count_if(side = 'after')",
        spend_after="sum(IF(side = 'after', amount, 0))",
    )


def changes(ledger: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Return transactions that were added, withdrawn or restated in republished files.

    ``deliveries`` comes from ``load_republished_deliveries``. Lines are compared by file,
    transaction number, supplier and date, with null strings treated as empty.
    """
    key = TRANSACTION_KEY
    existing_rows = (
        deliveries.replaced_in(ledger)
        .selectExpr(*key, "amount", "true AS is_old")
        .fillna("")
    )
    combined = existing_rows.union(
        deliveries.payments.selectExpr(*key, "amount", "false")
    )
    return aggregate(
        combined,
        key,
        change="""CASE WHEN count_if(is_old) = 0 THEN 'added'
                       WHEN count_if(NOT is_old) = 0 THEN 'withdrawn'
                       ELSE 'restated' END""",
        rows_before="count_if(is_old)",
        rows_after="count_if(NOT is_old)",
        amount_before="sum(IF(is_old, amount, 0))",
        amount_after="sum(IF(is_old, 0, amount))",
    ).filter("rows_before != rows_after OR amount_before != amount_after")


def _as_ledger_rows(deliveries: Deliveries) -> DataFrame:
    return deliveries.payments.selectExpr(
        "payment_id",
        *STANDARD_COLUMNS,
        "delivered_at AS loaded_at",
        "path AS delivery_path",
        "record_no",
    )
