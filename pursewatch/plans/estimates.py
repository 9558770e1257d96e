"""Approximate aggregation jobs that trade some accuracy for a single low-cost pass."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators import sketches
from pursewatch.plans.common import resolve_output_folder
from pursewatch.sources.sinks import write_table
from pursewatch.sources.tables import Tables


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and 95th percentiles of amounts per department and month."""
    return sketches.estimate_amount_quantiles(Tables(spark, data_dir).payments)


def approx_supplier_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct suppliers per month, trailing year and to date; write monthly ``sketches``."""
    output_path = resolve_output_folder(spark, output_dir, "approx_supplier_counts")
    monthly_sketches = sketches.build_supplier_sketches(
        Tables(spark, data_dir).payments
    )
    return sketches.estimate_distinct_suppliers(
        write_table(monthly_sketches, f"{output_path}/sketches")
    )


def approx_frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's most frequently paid suppliers."""
    return sketches.estimate_frequent_suppliers(Tables(spark, data_dir).payments)
