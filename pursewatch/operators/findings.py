"""Summarise anomaly findings and attribute them to suppliers and categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.money import percent
from pursewatch.operators.anomalies import (
    DEFAULT_LIMITS,
    DUPLICATE_PATTERN,
    HIGH_PAYMENT,
    SERIES_KEY,
    SPEND_CONCENTRATION,
    TRANSACTION_CONCENTRATION,
    AnomalyLimits,
    duplicate_patterns,
    with_threshold,
)
from pursewatch.operators.reports import DEFAULT_TOP_N
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.ranking import rank_all, top_rows


def count_findings_by_dimension(anomalies: DataFrame) -> DataFrame:
    """Count findings in total and by type, severity, department, and type with severity.

    The total row is always present, even if it is 0. Each breakdown is ranked by descending count.
    """
    counts = aggregate(
        anomalies, ["anomaly_type", "severity", "department"], findings="count(*)"
    )
    unpivoted = counts.selectExpr(
        """stack(5, 'total', '', 'type', anomaly_type, 'severity', severity,
                    'department', department, 'type_severity', anomaly_type || '/' || severity
           ) AS (breakdown, value)""",
        "findings",
    ).union(anomalies.sparkSession.sql("VALUES ('total', '', 0L)"))
    return aggregate(
        unpivoted, ["breakdown", "value"], count="sum(findings)"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY breakdown ORDER BY count DESC, value) AS rank",
    )


def count_findings_by_severity(anomalies: DataFrame) -> DataFrame:
    """Return one row with the number of findings, in total and per severity."""
    levels = ("high", "medium", "info")
    counts = {
        f"{level}_severity": f"count_if(severity = '{level}')" for level in levels
    }
    return aggregate(anomalies, [], total="count(*)", **counts)


def amount_desc_order() -> list[Column | str]:
    """Return sort keys for descending signed amount, with text columns as tie-breakers."""
    return [F.desc("amount"), "anomaly_type", "department", "supplier", "details"]


def top_anomalies(anomalies: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top findings by amount, ranking supplier totals and single payments together."""
    findings = anomalies.drop("count")
    return top_rows(findings, amount_desc_order(), limit).select(
        "rank", *findings.columns
    )


def build_risk_register(payments: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Rank non-blank suppliers with findings by high-severity count, then by spend."""
    concentration_types = (SPEND_CONCENTRATION, TRANSACTION_CONCENTRATION)
    finding_counts = aggregate(
        anomalies.filter("supplier != ''"),
        ["supplier"],
        high_payments=f"count_if(anomaly_type = '{HIGH_PAYMENT}')",
        duplicate_patterns=f"count_if(anomaly_type = '{DUPLICATE_PATTERN}')",
        concentration_flags=f"count_if(anomaly_type IN {concentration_types})",
        high_severity="count_if(severity = 'high')",
        flagged_departments="count(DISTINCT department)",
    )
    payment_totals = aggregate(
        payments,
        ["supplier"],
        transactions="count(*)",
        spend="sum(amount)",
        last_paid="max(date)",
    )
    order = [F.desc("high_severity"), F.desc("spend"), "supplier"]
    return rank_all(finding_counts.join(payment_totals, "supplier"), order).selectExpr(
        "supplier", "rank", "* EXCEPT (supplier, rank)"
    )


def summarise_flagged_spend(
    classified: DataFrame, thresholds: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Summarise high or duplicate payments per department and category, counting each once."""
    duplicates = duplicate_patterns(classified, limits).selectExpr(
        *SERIES_KEY, "true AS repeated"
    )
    payments = with_threshold(
        classified.select(*SERIES_KEY, "category"), thresholds, "left"
    )
    return aggregate(
        join_lookup(payments, duplicates, SERIES_KEY, "left"),
        ["department", "category"],
        transactions="count(*)",
        spend="sum(amount)",
        high_rows="count_if(amount > threshold)",
        repeated_rows="count_if(repeated)",
        flagged_rows="count_if(amount > threshold OR repeated)",
        flagged_spend="sum(IF(amount > threshold OR repeated, amount, 0))",
    ).withColumn("flagged_spend_pct", percent("flagged_spend", "spend"))
