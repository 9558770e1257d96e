"""Data quality jobs for the ledger and its publishers."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators import quality
from pursewatch.plans.common import cast_decimals_to_double, resolve_output_folder
from pursewatch.primitives.storage import literally
from pursewatch.sources.sinks import write_tables
from pursewatch.sources.tables import Tables


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``metrics``, ``departments`` and ``findings`` tables and return ``metrics``."""
    # Read without the declared schema, which would fill a missing column with nulls.
    payments = spark.read.parquet(literally(Tables(spark, data_dir).path("payments")))
    folder = resolve_output_folder(spark, output_dir, "quality_report")
    return cast_decimals_to_double(
        write_tables(vars(quality.validate(payments)), folder)["metrics"]
    )


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List issues and warnings: nulls, blanks, refunds, zeros and duplicate transaction numbers."""
    return quality.run_quality_checks(Tables(spark, data_dir).payments)


def department_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each department's row count, dates, missing text, refunds and suppliers."""
    return quality.profile_departments(Tables(spark, data_dir).payments)


def repeated_transaction_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transaction numbers with the departments, suppliers and dates they span."""
    return cast_decimals_to_double(
        quality.repeated_transaction_numbers(Tables(spark, data_dir).payments)
    )


def publication_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication status and delay for each department and month."""
    return quality.publication_coverage(Tables(spark, data_dir).payments)
