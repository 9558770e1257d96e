"""Machine learning jobs that use the ledger and analyst labels."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.learning import (
    category_model,
    ceilings,
    forecast,
    model_tier,
    propagation,
    segments,
    themes,
)
from pursewatch.learning.language_model import get_configured_model
from pursewatch.operators import verdicts
from pursewatch.operators.categories import classify, filter_uncategorised
from pursewatch.plans.common import (
    cast_decimals_to_double,
    classified_payments,
    resolve_output_folder,
)
from pursewatch.sources.sinks import write_table
from pursewatch.sources.tables import Tables

# Hold out 20% of the labels from training to evaluate the model's accuracy.
_HOLDOUT_CONDITION = "payment_id % 5 = 0"


def learned_category_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a ``model``, then predict a category for every uncategorised payment."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "learned_category_fallback")
    training_data = verdicts.with_labels(
        tables.payments, tables.reviews.filter(f"NOT ({_HOLDOUT_CONDITION})")
    )
    model = write_table(category_model.train(training_data), f"{output_path}/model")
    predictions = category_model.predict(
        filter_uncategorised(classified_payments(tables)), model
    )
    holdout_labels = verdicts.get_latest_labels(
        tables.reviews.filter(_HOLDOUT_CONDITION)
    )
    return predictions.join(
        holdout_labels.toDF("payment_id", "held_out_label"), "payment_id", "left"
    )


def category_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier with the rules, using cross-validation grouped by supplier."""
    tables = Tables(spark, data_dir)
    labelled = verdicts.with_labels(tables.payments, tables.reviews)
    examples = classify(labelled, tables.lookup, tables.keywords).select(
        "payment_id", "label", "category", "description", "expense_type", "supplier"
    )
    return category_model.cross_validate(examples).selectExpr(
        "payment_id", "label", "category AS rule_category", "fold", "predicted"
    )


def propagate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score categories for unmapped expense types by label propagation over shared suppliers."""
    tables = Tables(spark, data_dir)
    return propagation.propagate_categories(tables.payments, tables.lookup)


def discover_spend_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the text of uncategorised payments into themes, each with its top terms."""
    uncategorised = filter_uncategorised(classified_payments(Tables(spark, data_dir)))
    return cast_decimals_to_double(themes.discover_themes(uncategorised))


def language_model_category_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify uncategorised payments with the configured language model; write its ``answers``."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(
        spark, output_dir, "language_model_category_tier"
    )
    model = get_configured_model(spark)
    uncategorised = filter_uncategorised(classified_payments(tables))
    return model_tier.classify_with_model(
        uncategorised, tables.keywords, model, f"{output_path}/answers"
    )


def learned_payment_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the last six months' payments against limits learned per supplier and spend type."""
    return cast_decimals_to_double(
        ceilings.flag_recent_payments(classified_payments(Tables(spark, data_dir)))
    )


def monthly_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's spend for the next six months and backtest on the last six."""
    return forecast.forecast_spend(Tables(spark, data_dir).payments)


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into six segments by payment behaviour."""
    return segments.segment_suppliers(Tables(spark, data_dir).payments)
