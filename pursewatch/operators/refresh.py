"""Incremental updates to stored totals and findings after a delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.operators.anomalies import (
    DUPLICATE_PATTERN,
    HIGH_PAYMENT,
    SERIES_KEY,
    detect_payment_anomalies,
    detect_supplier_concentration,
)
from pursewatch.primitives.grouping import aggregate, compute_totals
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.storage import materialise

TOTALS_KEY = ("department", "month", "category")
TOTALS_SCHEMA = """department string, month string, category string, transactions bigint,
            spend decimal(38,2)"""
FILE_TOTALS_KEY = (*TOTALS_KEY, "source_file")
FILE_TOTALS_SCHEMA = f"source_file string, {TOTALS_SCHEMA}"
FINDING_KEY = ("anomaly_type", "department", "supplier", "payment_amount")
REGISTER_SCHEMA = """anomaly_type string, department string, supplier string, payment_amount decimal(18,2),
              count bigint, severity string, resolved boolean"""

_IS_PAYMENT_ANOMALY = f"anomaly_type IN ('{HIGH_PAYMENT}', '{DUPLICATE_PATTERN}')"


def compute_file_totals(classified: DataFrame) -> DataFrame:
    """Compute each file's contribution to the monthly totals.

    Replacing a file's contribution is idempotent, unlike applying a delta.
    """
    payments_with_month = classified.withColumn(
        "month", F.date_format("date", "yyyy-MM")
    )
    return compute_totals(payments_with_month, *FILE_TOTALS_KEY)


def compare_totals(stored_totals: DataFrame, file_totals: DataFrame) -> DataFrame:
    """Compare stored monthly totals with summed ``file_totals`` and derive each row's action."""
    columns = (*TOTALS_KEY, "transactions", "spend")
    combined = stored_totals.selectExpr(*columns, "true AS is_old").union(
        file_totals.selectExpr(*columns, "false")
    )
    comparison = aggregate(
        combined,
        TOTALS_KEY,
        transactions_before="sum(IF(is_old, transactions, 0))",
        spend_before="sum(IF(is_old, spend, 0))",
        transactions="sum(IF(is_old, 0, transactions))",
        spend="sum(IF(is_old, 0, spend))",
    )
    return comparison.selectExpr(
        *TOTALS_KEY,
        """CASE WHEN transactions_before = 0 THEN 'inserted'
                WHEN transactions = 0 THEN 'deleted'
                WHEN transactions != transactions_before OR spend != spend_before THEN 'updated'
                ELSE 'unchanged' END AS action""",
        *comparison.columns[len(TOTALS_KEY) :],
    )


def build_open_findings(anomalies: DataFrame) -> DataFrame:
    """Convert anomalies to register rows with a key that is stable across loads.

    Equal high payments are grouped into one finding. A supplier's total changes with every load,
    so concentration findings use a ``payment_amount`` of 0.
    """
    keyed_anomalies = anomalies.selectExpr(
        "*", f"IF({_IS_PAYMENT_ANOMALY}, amount, 0) AS payment_amount"
    )
    return aggregate(
        keyed_anomalies,
        FINDING_KEY,
        count="sum(count)",
        severity="max(severity)",
        resolved="false",
    )


def recompute_affected_findings(
    changed_payments: DataFrame,
    ledger: DataFrame,
    register: DataFrame,
    thresholds: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``register`` rows affected by ``changed_payments`` and the recomputed findings.

    High payments and duplicates are detected per series, and concentration per department, so only
    ledger rows in an affected series or department are re-aggregated.
    """
    series_keys = materialise(changed_payments.select(*SERIES_KEY).distinct())
    departments = series_keys.select("department").distinct()
    series_rows = materialise(join_lookup(ledger, series_keys, SERIES_KEY, "left_semi"))
    department_rows = join_lookup(ledger, departments, ["department"], "left_semi")
    anomalies = detect_payment_anomalies(series_rows, thresholds).union(
        detect_supplier_concentration(department_rows)
    )
    keyed_register = register.withColumn("amount", F.col("payment_amount"))
    affected_findings = join_lookup(
        keyed_register.filter(_IS_PAYMENT_ANOMALY), series_keys, SERIES_KEY, "left_semi"
    ).union(
        join_lookup(
            keyed_register.filter(f"NOT {_IS_PAYMENT_ANOMALY}"),
            departments,
            ["department"],
            "left_semi",
        )
    )
    return affected_findings, build_open_findings(anomalies)


def compare_findings(register: DataFrame, current_findings: DataFrame) -> DataFrame:
    """Return findings that are new, resolved, or have a different count than in ``register``."""
    before = register.filter("NOT resolved").selectExpr(
        *FINDING_KEY, "count AS count_before", "severity AS severity_before"
    )
    after = current_findings.selectExpr(
        *FINDING_KEY, "count AS count_after", "severity AS severity_after"
    )
    return (
        before.join(after, list(FINDING_KEY), "full")
        .filter("count_before IS DISTINCT FROM count_after")
        .selectExpr(
            *FINDING_KEY,
            """CASE WHEN count_before IS NULL THEN 'new'
                    WHEN count_after IS NULL THEN 'resolved'
                    ELSE 'changed' END AS change""",
            "coalesce(count_before, 0) AS count_before",
            "coalesce(count_after, 0) AS count_after",
            "severity_before",
            "severity_after",
        )
    )


def build_register_updates(changes: DataFrame) -> DataFrame:
    """Convert changes to register rows. Resolved findings retain their last count and severity."""
    return changes.selectExpr(
        *FINDING_KEY,
        "IF(change = 'resolved', count_before, count_after) AS count",
        "coalesce(severity_after, severity_before) AS severity",
        "change = 'resolved' AS resolved",
    )
