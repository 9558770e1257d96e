"""Incremental streaming jobs that process new data and return their output table.

Reuse the same ``output_dir`` for every run of a job: it holds the stream's checkpoint and state.
"""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.plans.common import cast_decimals_to_double, resolve_output_folder
from pursewatch.sources.tables import Tables
from pursewatch.streaming import detectors, ingest, totals


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and classify new files into ``payments``, and record them in ``audit``."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_ingest_files")
    job = ingest.ingest_files(
        tables.inbox_stream(), tables.layouts, tables.lookup, tables.keywords, folder
    )
    return cast_decimals_to_double(job.finish())


def stream_category_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new payments to the monthly ``totals`` per department and category."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_category_spend")
    job = totals.category_spend(
        tables.payment_stream(), tables.lookup, tables.keywords, folder
    )
    return cast_decimals_to_double(job.finish())


def stream_load_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update per-department quality metrics in ``periods`` over seven-day sliding windows."""
    folder = resolve_output_folder(spark, output_dir, "stream_load_quality")
    return totals.start_quality_monitoring(
        Tables(spark, data_dir).payment_stream(), folder
    ).finish()


def stream_high_payment_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each new payment above the threshold to ``alerts``, with its category."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_high_payment_alerts")
    job = detectors.start_high_payment_alerts(
        tables.payment_stream(),
        tables.thresholds,
        tables.lookup,
        tables.keywords,
        folder,
    )
    return cast_decimals_to_double(job.finish())


def stream_duplicate_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update duplicate ``findings`` by matching new payments against the full history."""
    folder = resolve_output_folder(spark, output_dir, "stream_duplicate_patterns")
    job = detectors.duplicate_patterns(Tables(spark, data_dir).payment_stream(), folder)
    return cast_decimals_to_double(job.finish())


def stream_supplier_concentration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update concentration ``flags`` with new payments, retracting flags that no longer apply."""
    folder = resolve_output_folder(spark, output_dir, "stream_supplier_concentration")
    job = detectors.start_concentration_detection(
        Tables(spark, data_dir).payment_stream(), folder
    )
    return cast_decimals_to_double(job.finish())
