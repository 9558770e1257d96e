"""Jobs for supplier entity resolution and for analysing departments' dependence on suppliers."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators import dependence, suppliers, trends
from pursewatch.plans.common import (
    cast_decimals_to_double,
    classified_payments,
    resolve_output_folder,
)
from pursewatch.sources.sinks import write_table
from pursewatch.sources.tables import Tables


def supplier_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of supplier names that likely refer to the same entity."""
    return suppliers.find_name_matches(Tables(spark, data_dir).payments)


def resolve_supplier_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map supplier name variants to a canonical name; write the mapping to ``supplier_groups``."""
    output_path = resolve_output_folder(spark, output_dir, "resolve_supplier_groups")
    supplier_groups = suppliers.resolve_groups(Tables(spark, data_dir).payments)
    return cast_decimals_to_double(
        write_table(supplier_groups, f"{output_path}/supplier_groups")
    )


def resolved_supplier_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicates and concentration per resolved supplier; flag those masked by name variants."""
    payments = Tables(spark, data_dir).payments
    return cast_decimals_to_double(
        suppliers.detect_resolved_anomalies(
            payments, suppliers.resolve_groups(payments)
        )
    )


def supplier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by spend and flag the top suppliers that account for 80% of the total."""
    return cast_decimals_to_double(
        dependence.rank_suppliers_by_spend(Tables(spark, data_dir).payments)
    )


def rolling_supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier concentration over rolling 12-month windows."""
    return cast_decimals_to_double(
        dependence.rolling_concentration(Tables(spark, data_dir).payments)
    )


def category_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier concentration by department and category."""
    return cast_decimals_to_double(
        dependence.market_concentration(classified_payments(Tables(spark, data_dir)))
    )


def shared_supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments that share suppliers in a category, as candidates for joint procurement."""
    return cast_decimals_to_double(
        dependence.find_shared_suppliers(classified_payments(Tables(spark, data_dir)))
    )


def supplier_spend_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the suppliers that contribute most to each department's year-on-year spend change."""
    return cast_decimals_to_double(
        trends.rank_supplier_spend_changes(Tables(spark, data_dir).payments)
    )
