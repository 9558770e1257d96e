"""The three standard detectors: high payments, duplicate patterns and supplier concentration.

Null and '' are treated as two distinct suppliers. Amount and share thresholds are exclusive;
the day window is inclusive.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.money import (
    format_one_decimal,
    percent_or_null,
    pounds,
    share_above,
)
from pursewatch.primitives.grouping import aggregate, roll_up, compute_totals
from pursewatch.primitives.joins import (
    build_bloom_filter,
    join_lookup,
    is_known_broadcastable,
)
from pursewatch.primitives.storage import materialise, materialise_if_expensive
from pursewatch.schemas import ANOMALY_COLUMNS

HIGH_PAYMENT = "high_payment"
DUPLICATE_PATTERN = "duplicate_pattern"
SPEND_CONCENTRATION = "supplier_concentration_spend"
TRANSACTION_CONCENTRATION = "supplier_concentration_txn"

SERIES_KEY = ("department", "supplier", "amount")

# SQL expression for the gaps in days between consecutive entries of a series' sorted ``dates``.
DATE_GAPS_EXPR = "transform(slice(dates, 2, size(dates)), (day, place) -> datediff(day, dates[place]))"


@dataclass(frozen=True)
class AnomalyLimits:
    """Anomaly detection thresholds, excluding the per-department high-payment threshold."""

    window_days: int = 7
    high_severity_repeats: int = 4
    spend_share: Decimal = Decimal("0.15")
    transaction_share: Decimal = Decimal("0.10")


DEFAULT_LIMITS = AnomalyLimits()


def with_threshold(
    payments: DataFrame, thresholds: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the high-payment ``threshold`` of each row's department."""
    return join_lookup(
        payments, thresholds.select("department", "threshold"), ["department"], how
    )


def high_payments(payments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return payments above their department's threshold, with the anomaly columns added."""
    details = F.concat(
        F.lit("Payment of "),
        pounds("amount"),
        F.lit(" exceeds "),
        pounds("threshold"),
        F.lit(" threshold"),
    )
    return (
        with_threshold(payments, thresholds)
        .filter("amount > threshold")
        .withColumn("details", details)
        .selectExpr(
            "*",
            f"'{HIGH_PAYMENT}' AS anomaly_type",
            "'high' AS severity",
            "1L AS count",
        )
    )


def payment_series(
    payments: DataFrame, *finer_keys: str, **more_measures: str
) -> DataFrame:
    """Aggregate the ``count`` and sorted distinct ``dates`` per department, supplier and amount.

    A series stores each date at most once regardless of its payment count, and each task partially
    aggregates its rows before the single shuffle. Streaming DataFrames are also supported.
    """
    # Spark sorts fastest when the first key has high cardinality.
    keys = ["amount", "supplier", "department", *finer_keys]
    dates_expr = "sort_array(collect_set(date))"
    return aggregate(
        payments, keys, count="count(*)", dates=dates_expr, **more_measures
    )


def duplicate_pattern_condition(limits: AnomalyLimits = DEFAULT_LIMITS) -> str:
    """Return a SQL predicate for series with two payments on the same day or within the window."""
    return f"(count > size(dates) OR count > 1 AND array_min({DATE_GAPS_EXPR}) <= {limits.window_days})"


def detect_duplicate_patterns(
    series: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return series with a repeat payment within the window, with the anomaly columns added."""
    details_suffix = F.expr(
        f"' paid ' || count || ' times within {limits.window_days} days'"
    )
    return (
        series.filter(duplicate_pattern_condition(limits))
        .withColumn("details", F.concat(pounds("amount"), details_suffix))
        .selectExpr(
            "*",
            f"'{DUPLICATE_PATTERN}' AS anomaly_type",
            f"IF(count >= {limits.high_severity_repeats}, 'high', 'medium') AS severity",
        )
    )


def duplicate_patterns(
    payments: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one finding per department, supplier and amount paid twice within the window.

    A single such pair flags the series; count and severity are then based on its full history.
    """
    return detect_duplicate_patterns(payment_series(payments), limits).selectExpr(
        *ANOMALY_COLUMNS
    )


def concentration_findings(
    supplier_totals: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    department_totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row per share limit a supplier exceeds, given totals per department and supplier.

    Spend shares use net amounts, so refunds can push them above 100%, and they are undefined for a
    department with zero net spend. The anomaly columns are added to the input columns. If
    ``department_totals`` is provided, only those departments are evaluated, in a single pass.
    """
    if department_totals is None:
        department_totals = roll_up(supplier_totals, "department")
    departments = department_totals.selectExpr(
        "department",
        "transactions AS department_transactions",
        "spend AS department_spend",
    )

    def build_finding(
        anomaly_type: str, severity: str, measure: str, label: str, limit: Decimal
    ):
        total_col = f"department_{measure}"
        details = F.concat(
            format_one_decimal(percent_or_null(measure, total_col)),
            F.lit(f"% of department {label} (>{float(limit * 100)}% threshold)"),
        )
        fields = F.struct(
            F.lit(anomaly_type).alias("anomaly_type"),
            F.lit(severity).alias("severity"),
            details.alias("details"),
        )
        return F.when(share_above(measure, total_col, limit), fields)

    findings = F.array(
        build_finding(
            SPEND_CONCENTRATION, "high", "spend", "total spend", limits.spend_share
        ),
        build_finding(
            TRANSACTION_CONCENTRATION,
            "medium",
            "transactions",
            "transactions",
            limits.transaction_share,
        ),
    )
    return (
        join_lookup(supplier_totals, departments, ["department"])
        .select(*supplier_totals.columns, F.inline(findings))
        .filter("anomaly_type IS NOT NULL")
        .selectExpr("*", "spend AS amount", "transactions AS count")
    )


def detect_supplier_concentration(
    payments: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Flag suppliers whose share of a department's spend or transactions exceeds the limit."""
    supplier_totals = materialise_if_expensive(
        compute_totals(payments, "department", "supplier")
    )
    return concentration_findings(supplier_totals, limits).selectExpr(*ANOMALY_COLUMNS)


def detect_payment_anomalies(
    payments: DataFrame, thresholds: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect high payments and duplicate patterns, which each depend on only one payment series."""
    if not is_known_broadcastable(payments):
        payments = _filter_candidate_payments(payments, thresholds)
    high_payment_findings = high_payments(payments, thresholds).selectExpr(
        *ANOMALY_COLUMNS
    )
    return high_payment_findings.union(duplicate_patterns(payments, limits))


def detect_anomalies(
    payments: DataFrame, thresholds: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the union of all detectors' findings. A payment can contribute to several findings."""
    concentration = detect_supplier_concentration(payments, limits)
    return detect_payment_anomalies(payments, thresholds, limits).union(concentration)


def _filter_candidate_payments(payments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Prefilter to the payments of high-value or repeated series, allowing a few false positives.

    Most series are a single ordinary payment. Counting key hashes identifies these far more cheaply
    than sorting names and collecting dates, and a hash collision only adds a harmless candidate.
    """
    hashed = payments.select(
        *SERIES_KEY, "date", F.xxhash64(*SERIES_KEY).alias("series")
    )
    repeated_series = aggregate(hashed, ["series"], count="count(*)").filter(
        "count > 1"
    )
    bloom, join_condition = build_bloom_filter(
        materialise(repeated_series.select("series"))
    )
    min_thresholds = aggregate(thresholds, ["department"], threshold="min(threshold)")
    joined = with_threshold(hashed, min_thresholds, "left").join(
        bloom, join_condition, "left"
    )
    candidates = joined.filter("amount > threshold OR _word IS NOT NULL")
    return materialise(candidates.select(*SERIES_KEY, "date"))
