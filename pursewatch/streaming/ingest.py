"""Streaming ingestion and classification of delivered files."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators import ingest
from pursewatch.operators.categories import classify
from pursewatch.primitives.storage import materialise, own_scratch
from pursewatch.rules import RuleBook
from pursewatch.schemas import CLASSIFIED_SCHEMA
from pursewatch.sources.deliveries import (
    DeliveryTree,
    as_tree,
    stream_delivery_tree,
    read_files_skipped_by_stream,
)
from pursewatch.sources.sinks import append_batch, read_batches
from pursewatch.streaming.runner import RunningJob, start

LOADED_PAYMENTS_SCHEMA = f"path string, {CLASSIFIED_SCHEMA}, tier int"


def ingest_files(
    inbox: DataFrame,
    layouts: DataFrame,
    lookup: DataFrame,
    keywords: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Append each new file's rows to ``payments``, partitioned by month, and its status to ``audit``.

    Each path is loaded once. Skipped files and rejected records do not fail the stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(as_tree(batch_df), layouts, lookup, keywords, output_dir, batch_id)

    return RunningJob(
        start(inbox, process_batch, output_dir, every),
        lambda: read_batches(
            inbox.sparkSession, f"{output_dir}/payments", LOADED_PAYMENTS_SCHEMA
        ),
    )


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: RuleBook,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> RunningJob:
    """Run ``ingest_files`` on a directory of ``<department>/<name>.csv`` files.

    Spark's streaming file source ignores empty files and names that start with '_' or '.'. Any
    new files of this kind are ingested at startup, in a batch with a negative ID.
    """
    rule_tables = rules.layouts, rules.lookup, rules.keywords
    with own_scratch(spark):
        audit = read_batches(spark, f"{output_dir}/audit", "path string, batch int")
        skipped_files = read_files_skipped_by_stream(
            spark, input_dir, audit.select("path")
        )
        if not skipped_files.paths.isEmpty():
            batch_id = audit.selectExpr("least(min(batch), 0) - 1").first()[0]
            _write_batch(skipped_files, *rule_tables, output_dir, batch_id)
    file_stream = stream_delivery_tree(spark, input_dir, files_per_batch)
    return ingest_files(file_stream, *rule_tables, output_dir, every)


def _write_batch(
    tree: DeliveryTree,
    layouts: DataFrame,
    lookup: DataFrame,
    keywords: DataFrame,
    output_dir: str,
    batch_id: int,
) -> None:
    lines = materialise(
        ingest.load_lines(tree.inbox, layouts).drop(*ingest.RAW_COLUMNS)
    )
    classified = classify(ingest.get_valid_payments(lines, "path"), lookup, keywords)
    # Rebalance to avoid small files while still splitting skewed months across tasks.
    rebalanced = classified.hint("rebalance", "month")
    append_batch(rebalanced, f"{output_dir}/payments", batch_id, split_by=["month"])
    append_batch(
        ingest.build_full_audit(lines, tree.paths), f"{output_dir}/audit", batch_id
    )
