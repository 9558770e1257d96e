"""Reporting jobs for spend breakdowns and trends."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.learning.language_model import get_configured_model
from pursewatch.learning.policy_briefing import write_briefings
from pursewatch.operators import briefing, reports, statistics, trends
from pursewatch.plans.common import (
    cast_decimals_to_double,
    classified_payments,
    detect_ledger_anomalies,
    resolve_output_folder,
)
from pursewatch.primitives.grouping import compute_totals
from pursewatch.primitives.storage import materialise
from pursewatch.sources.sinks import write_json, write_table, write_text
from pursewatch.sources.tables import Tables


def spend_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the whole ledger."""
    return cast_decimals_to_double(
        reports.overview(
            reports.compute_ledger_aggregates(Tables(spark, data_dir).payments)
        )
    )


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount quantiles overall, per department and per category."""
    classified = classified_payments(Tables(spark, data_dir))
    amounts = materialise(classified.select("department", "category", "amount"))
    return cast_decimals_to_double(reports.amount_distribution(amounts))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by spend, with each category's share of the total."""
    category_totals = compute_totals(
        classified_payments(Tables(spark, data_dir)), "category"
    )
    return cast_decimals_to_double(reports.category_spend(category_totals))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five departments by spend."""
    supplier_totals = compute_totals(
        Tables(spark, data_dir).payments, "department", "supplier"
    )
    return cast_decimals_to_double(reports.top_departments(supplier_totals))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by spend across all departments."""
    supplier_totals = compute_totals(Tables(spark, data_dir).payments, "supplier")
    return cast_decimals_to_double(reports.top_by_spend(supplier_totals, "supplier"))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, spend and shares for each month."""
    monthly_totals = reports.compute_monthly_totals(Tables(spark, data_dir).payments)
    return cast_decimals_to_double(reports.monthly_trends(monthly_totals))


def monthly_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a department's spend in a category doubles or halves."""
    return cast_decimals_to_double(
        trends.detect_trend_alerts(classified_payments(Tables(spark, data_dir)))
    )


def year_end_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spending surges in March, before the financial year ends."""
    return cast_decimals_to_double(
        trends.year_end_surge(classified_payments(Tables(spark, data_dir)))
    )


def spend_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ``cube`` of totals by department, expense area, category and year for drill-down."""
    folder = resolve_output_folder(spark, output_dir, "spend_cube")
    cube = reports.spend_cube(classified_payments(Tables(spark, data_dir)))
    return cast_decimals_to_double(write_table(cube, f"{folder}/cube"))


def summary_stats_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``statistics`` as one nested JSON object and return its flattened values."""
    folder = resolve_output_folder(spark, output_dir, "summary_stats_document")
    return statistics.flatten_documents(
        _write_statistics_json(Tables(spark, data_dir), folder)
    )


def policy_briefing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ``briefing`` from statistics using the configured language model or a template."""
    folder = resolve_output_folder(spark, output_dir, "policy_briefing")
    document = _write_statistics_json(Tables(spark, data_dir), folder)
    briefings = materialise(write_briefings(document, get_configured_model(spark)))
    write_text(briefings, f"{folder}/briefing")
    return briefings


def department_briefing_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return key metrics as sentences and write overall and per-department ``briefings``."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "department_briefing_lines")
    lines = materialise(
        briefing.lines(classified_payments(tables), detect_ledger_anomalies(tables))
    )
    write_text(
        briefing.render_briefings(lines), f"{folder}/briefings", split_by=["scope"]
    )
    return cast_decimals_to_double(lines)


def _write_statistics_json(tables: Tables, folder: str) -> DataFrame:
    classified = classified_payments(tables)
    aggregates, anomalies = statistics.compute_aggregates_and_anomalies(
        classified, tables.thresholds
    )
    document = statistics.build_document(classified, anomalies, digest=aggregates)
    return write_json(document, f"{folder}/statistics")
