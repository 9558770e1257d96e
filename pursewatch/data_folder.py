"""Ingest publishers' CSV files into the data folder used by all table-based jobs."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch import schemas
from pursewatch.operators import republication
from pursewatch.operators.intake import IntakeLog
from pursewatch.primitives.storage import exists
from pursewatch.rules import RuleBook
from pursewatch.sources.deliveries import read_delivery_tree
from pursewatch.sources.huge_files import SMALL_ROW_GROUP_OPTIONS
from pursewatch.sources.sinks import write_tables
from pursewatch.sources.tables import ADDED_FILES, Tables, create_literal_table
from pursewatch.updates import StoredLedger

# A file can be redelivered under the same name, so inbox paths are prefixed with the delivery time.
_TIMESTAMP_PREFIX_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS "


def create_data_folder(
    spark: SparkSession, input_dir: str, data_dir: str, rules: RuleBook
) -> Tables:
    """Create a data folder from a tree of ``<department>/<name>.csv`` files.

    Every file is written to the inbox, with very large files split into chunks. The ledger holds
    the latest version of each file that loads successfully. The review and rule edit tables start
    empty. Raises ``FileExistsError`` if the folder exists, because its tables may contain manual
    edits that cannot be regenerated.
    """
    if exists(spark, data_dir):
        raise FileExistsError(f"{data_dir} exists already.")
    tables = Tables(spark, data_dir)
    empty_payments = create_literal_table(spark, [], schemas.PAYMENTS_SCHEMA)
    _append_files(
        read_delivery_tree(spark, input_dir).inbox, tables.path("spend_files")
    )
    intake_log = IntakeLog(spark, f"{data_dir}/intake")
    intake_log.take_in(tables.inbox, rules.layouts, empty_payments)
    initial_tables = {
        "payments.parquet": republication.merge(
            empty_payments, intake_log.deliveries()
        ),
        "category_reviews.parquet": create_literal_table(
            spark, [], schemas.REVIEWS_SCHEMA
        ),
        "rule_edits.parquet": create_literal_table(
            spark, [], schemas.RULE_EDITS_SCHEMA
        ),
    }
    write_tables(initial_tables | rules.as_files(), data_dir)
    return tables


def add_to_data_folder(
    spark: SparkSession, input_dir: str, data_dir: str, detect: bool = True
) -> Tables:
    """Append new and modified files to a data folder's inbox and merge them into its ledger.

    A file replaces any earlier file with the same department and name. All other payments keep
    their ids. Overwrites ``audit``, ``anomalies`` (none if ``detect`` is false) and ``statistics``.
    Unreadable files are recorded in the audit and retried on the next run.
    """
    tables = Tables(spark, data_dir)
    known_files = tables.inbox.selectExpr(
        f"substring(path, {len(_TIMESTAMP_PREFIX_FORMAT) + 1}) AS path", "delivered_at"
    )
    tree = read_delivery_tree(spark, input_dir, known_files)
    _append_files(tree.inbox, tables.path(ADDED_FILES))
    updated = Tables(spark, data_dir)
    StoredLedger(updated, data_dir).update(
        updated.inbox, detect, found=_with_timestamped_path(tree.paths)
    )
    return updated


def _with_timestamped_path(files: DataFrame) -> DataFrame:
    path_expr = (
        f"date_format(delivered_at, '{_TIMESTAMP_PREFIX_FORMAT}') || path AS path"
    )
    return files.selectExpr(path_expr, "* EXCEPT (path)")


def _append_files(files: DataFrame, table_path: str) -> None:
    _with_timestamped_path(files).write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
        table_path, "append"
    )
