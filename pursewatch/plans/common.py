"""Helpers shared across jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators.anomalies import detect_anomalies
from pursewatch.operators.categories import classify
from pursewatch.primitives.storage import generate_folder_path
from pursewatch.sources.tables import Tables

log = logging.getLogger(__name__)


def classified_payments(tables: Tables) -> DataFrame:
    """Return the ledger with each payment's category and tier, using the rules in ``tables``."""
    return classify(tables.payments, tables.lookup, tables.keywords)


def detect_ledger_anomalies(tables: Tables) -> DataFrame:
    """Run the standard anomaly detectors on the ledger."""
    return detect_anomalies(tables.payments, tables.thresholds)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Log and return a job's output path: ``output_dir`` if set, else a new shared storage path."""
    output_path = output_dir or generate_folder_path(spark, job_name)
    log.info("%s writes to %s", job_name, output_path)
    return output_path


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Lossy, so apply after all aggregations and comparisons."""
    return df.selectExpr(
        *(
            (
                f"double(`{name}`) AS `{name}`"
                if dtype.startswith("decimal")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )
