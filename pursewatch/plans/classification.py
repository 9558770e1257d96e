"""Jobs for classifying payments and for evaluating and tuning the rules."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators import categories, reports, rule_tuning, verdicts
from pursewatch.plans.common import (
    cast_decimals_to_double,
    classified_payments,
    resolve_output_folder,
)
from pursewatch.primitives.grouping import compute_totals
from pursewatch.schemas import CLASSIFIED_SCHEMA, STANDARD_COLUMNS
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.sources.sinks import read_csv, write_csv, write_table
from pursewatch.sources.tables import Tables


def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's category and the rule tier that assigned it."""
    return classified_payments(Tables(spark, data_dir)).select(
        "payment_id", "category", "tier"
    )


def export_classified_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``classified_payments`` as CSV with a header and return the rows read back from it."""
    export_path = (
        f"{resolve_output_folder(spark, output_dir, 'export')}/classified_payments"
    )
    classified = classified_payments(Tables(spark, data_dir))
    write_csv(classified.selectExpr(*STANDARD_COLUMNS, "category"), export_path)
    return cast_decimals_to_double(read_csv(spark, export_path, CLASSIFIED_SCHEMA))


def classify_keywords_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify by keywords only, as for a new publisher, and flag conflicts with the lookup."""
    tables = Tables(spark, data_dir)
    return rule_tuning.find_keyword_conflicts(
        tables.payments, tables.lookup, tables.keywords
    )


def whole_word_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments whose category changes if keywords must match as whole words."""
    tables = Tables(spark, data_dir)
    changes = rule_tuning.find_whole_word_changes(
        tables.payments, tables.lookup, tables.keywords
    )
    return cast_decimals_to_double(changes)


def classify_by_supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign uncategorised payments their supplier's most frequent category."""
    return categories.classify_by_supplier_history(
        classified_payments(Tables(spark, data_dir))
    )


def tier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments classified by each rule tier."""
    return rule_tuning.tier_coverage(classified_payments(Tables(spark, data_dir)))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by payment count."""
    category_totals = compute_totals(
        classified_payments(Tables(spark, data_dir)), "category"
    )
    ranked = reports.category_spend(category_totals, by="transactions")
    return ranked.select(
        "category", "rank", "transactions", "pct_of_total_transactions"
    )


def expense_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each department's 20 most frequent expense types with their lookup rule, if any."""
    tables = Tables(spark, data_dir)
    return rule_tuning.expense_type_coverage(tables.payments, tables.lookup)


def uncategorised_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank uncategorised expense types by the impact of adding a rule for them."""
    classified = classified_payments(Tables(spark, data_dir))
    return cast_decimals_to_double(rule_tuning.uncategorised_backlog(classified))


def keyword_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's matches, wins and losses to find unused or overly broad keywords."""
    tables = Tables(spark, data_dir)
    classified = classified_payments(tables)
    return cast_decimals_to_double(
        rule_tuning.keyword_effectiveness(classified, tables.keywords)
    )


def lookup_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments each lookup rule matches, and those it misses only due to spelling."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        rule_tuning.lookup_rule_usage(tables.payments, tables.lookup)
    )


def apply_rule_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edited ``rules`` and ``reclassified`` ledger; return category spend changes."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "apply_rule_edits")
    edited_rules = rule_tuning.apply_edits(tables.lookup, tables.rule_edits)
    stored_rules = write_table(edited_rules, f"{output_path}/rules")
    reclassified = rule_tuning.reclassify(
        tables.payments, tables.lookup, stored_rules, tables.keywords
    )
    stored_payments = write_table(reclassified, f"{output_path}/reclassified")
    return cast_decimals_to_double(
        rule_tuning.summarise_category_changes(stored_payments)
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the rules against analyst labels."""
    tables = Tables(spark, data_dir)
    labelled = verdicts.with_labels(tables.payments, tables.reviews)
    return verdicts.compute_classification_metrics(
        categories.classify(labelled, tables.lookup, tables.keywords)
    )


def merge_review_overrides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ``decisions`` table, with analyst labels overriding rule-based categories.

    Writes only changed rows and deletes for payments that are no longer in the ledger.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "merge_review_overrides")
    latest_decisions = verdicts.apply_review_overrides(
        classified_payments(tables), tables.reviews
    )
    decisions_table = KeyedTable.like(
        latest_decisions, f"{output_path}/decisions", ["payment_id"]
    )
    decisions_table.align(latest_decisions)
    return decisions_table.read().select(
        "payment_id", "category", "decided_by", "overturned"
    )


def suggest_lookup_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new and corrected lookup rules where analyst labels agree."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        verdicts.suggest_lookup_rules(tables.payments, tables.lookup, tables.reviews)
    )


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keywords from words in uncategorised payments where analyst labels agree."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        verdicts.suggest_keywords(classified_payments(tables), tables.reviews)
    )
