"""Audit datasets: supporting payment lines for each finding, and a monetary unit sample."""

from fractions import Fraction

from pyspark.sql import DataFrame

from pursewatch.operators import anomalies
from pursewatch.operators.anomalies import DEFAULT_LIMITS, SERIES_KEY, AnomalyLimits
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.ranking import rank_within
from pursewatch.primitives.storage import (
    materialise,
    materialise_all,
    materialise_if_expensive,
)

DEFAULT_SAMPLE_SIZE = 200
DEFAULT_START_FRACTION = 0.5

_SUPPLIER_KEY = ("department", "supplier")
_CASE_COLUMNS = ("anomaly_type", "case_id", "severity", "details")
_PAYMENT_COLUMNS = ("payment_id", *_SUPPLIER_KEY, "date", "amount")
_LINE_COLUMNS = (*_PAYMENT_COLUMNS, "transaction_number", "source_file")


def build_evidence(
    payments: DataFrame, thresholds: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per standard detector finding and supporting payment line.

    The evidence is the payment itself for a high payment, the full series for a duplicate pattern,
    and all of the department's payments to the supplier for a concentration. ``case_id`` is the
    lowest payment id in a finding, and ``line_no`` numbers its lines by date, then id. Large
    findings are split across tasks.
    """
    lines = payments.select(*_LINE_COLUMNS)
    min_id = "min(payment_id)"

    def detect_concentration() -> DataFrame:
        supplier_totals = aggregate(
            lines,
            _SUPPLIER_KEY,
            transactions="count(*)",
            spend="sum(amount)",
            case_id=min_id,
        )
        return anomalies.concentration_findings(
            materialise_if_expensive(supplier_totals), limits
        )

    series = anomalies.payment_series(lines, case_id=min_id)
    duplicate_cases, concentration_cases = materialise_all(
        payments.sparkSession,
        lambda: anomalies.detect_duplicate_patterns(series, limits).select(
            *SERIES_KEY, *_CASE_COLUMNS
        ),
        lambda: detect_concentration().select(*_SUPPLIER_KEY, *_CASE_COLUMNS),
    )
    high_payments = anomalies.high_payments(
        lines.selectExpr("*", "payment_id AS case_id"), thresholds
    )
    evidence = (
        high_payments.select(*_LINE_COLUMNS, *_CASE_COLUMNS)
        .unionByName(join_lookup(lines, duplicate_cases, SERIES_KEY))
        .unionByName(join_lookup(lines, concentration_cases, _SUPPLIER_KEY))
    )
    case_key = ["department", "anomaly_type", "case_id"]
    return rank_within(
        evidence, case_key, ["date", "payment_id"], previous=["date"]
    ).selectExpr(
        "anomaly_type",
        "case_id",
        "rank AS line_no",
        "severity",
        "details",
        *_LINE_COLUMNS,
        "datediff(date, previous_date) AS days_since_previous",
    )


def monetary_unit_sample(
    payments: DataFrame,
    draws: int = DEFAULT_SAMPLE_SIZE,
    start: float | Fraction = DEFAULT_START_FRACTION,
) -> DataFrame:
    """Sample payments at ``draws`` evenly spaced points in each department's cumulative spend.

    Positive amounts are accumulated by date, then id. The sampling interval is their total divided
    by ``draws``, and ``start`` is the first draw's offset as a fraction of the interval. Each of a
    payment's ``hits`` represents one interval of spend, and a payment at least as large as the
    interval is ``certain`` to be selected.

    Daily totals identify the days that contain a draw, so only those days' payments are sorted.
    """
    offset = Fraction(str(start))
    if draws < 1 or not 0 <= offset < 1:
        raise ValueError(
            "A sample needs at least one draw, and a start from 0 up to but not 1."
        )

    def count_draws_before(position: str) -> str:
        """Return SQL for ceil(position * draws / total - start) using only integer arithmetic."""
        num, den = offset.as_integer_ratio()
        return f"(({position}) * {draws * den} + {den - num} * total - 1) DIV ({den} * total)"

    def count_hits(end: str) -> str:
        return f"{count_draws_before(end)} - {count_draws_before(f'{end} - pennies')}"

    day_key = ["department", "date"]
    positive_payments = payments.filter("amount > 0").selectExpr(
        *_PAYMENT_COLUMNS, "CAST(amount * 100 AS decimal(18,0)) AS pennies"
    )
    daily_totals = aggregate(
        positive_payments, day_key, pennies="sum(pennies)"
    ).selectExpr(
        "*",
        "sum(pennies) OVER (PARTITION BY department ORDER BY date) AS day_end",
        "sum(pennies) OVER (PARTITION BY department) AS total",
    )
    sampled_days = daily_totals.filter(f"{count_hits('day_end')} > 0").selectExpr(
        *day_key, "day_end - pennies AS day_start", "total"
    )
    candidates = join_lookup(positive_payments, materialise(sampled_days), day_key)
    return (
        rank_within(candidates, day_key, ["payment_id"], running=["pennies"])
        .selectExpr("*", f"int({count_hits('day_start + running_pennies')}) AS hits")
        .filter("hits > 0")
        .selectExpr(
            *_PAYMENT_COLUMNS,
            "hits",
            f"double(hits * total) / {100 * draws} AS represented_spend",
            f"pennies * {draws} >= total AS certain",
        )
    )
