"""Audit risk indicators beyond the high-payment, duplicate and concentration detectors."""

from pyspark.sql import DataFrame

from pursewatch.operators import anomalies
from pursewatch.operators.anomalies import DEFAULT_LIMITS, SERIES_KEY, AnomalyLimits
from pursewatch.operators.repeats import CADENCES
from pursewatch.primitives.grouping import aggregate, filter_purchases, compute_totals
from pursewatch.primitives.joins import join_lookup

# Bunching must be both statistically significant (z-score) and material (excess as a fraction of
# the expected payment count).
BUNCHING_MIN_Z_SCORE = 3
BUNCHING_MIN_EXCESS = 0.1

# Bands per side, beyond the two adjacent to the threshold, used to estimate the density slope.
_OUTER_BANDS = 3


def find_unrecovered_duplicates(
    payments: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return duplicate payments not offset by refunds, with the ``outstanding`` amount.

    A payment is surplus if the same amount was paid to the same supplier earlier that day or within
    the lookback window. Weekly instalments (two or more consecutive weekly gaps) are excluded. Each
    refund with the same department, supplier and amount offsets one surplus payment, unless it
    predates ``first_date``, the date of the earliest payment that was duplicated.
    """
    series_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY date)"
    weekly_range = "BETWEEN {} AND {}".format(*CADENCES["weekly"])
    # An off-schedule payment between two instalments must not make the second instalment surplus.
    resumes_schedule = f"gap + last_gap = 7 AND last_gap NOT {weekly_range} AND next_gap {weekly_range}"
    is_instalment = f"gap {weekly_range} AND (last_gap {weekly_range} OR next_gap {weekly_range}) OR {resumes_schedule}"
    daily_payments = (
        aggregate(filter_purchases(payments), [*SERIES_KEY, "date"], paid="count(*)")
        .selectExpr("*", f"datediff(date, lag(date) {series_window}) AS gap")
        .selectExpr(
            "*",
            f"lag(gap) {series_window} AS last_gap",
            f"lead(gap) {series_window} AS next_gap",
        )
        .selectExpr(
            "*",
            f"gap <= {limits.window_days} AND ({is_instalment}) IS NOT TRUE AS repeats",
        )
    )
    duplicates = aggregate(
        daily_payments.filter("repeats OR paid > 1"),
        SERIES_KEY,
        first_date="min(IF(repeats, date_sub(date, gap), date))",
        surplus_payments="sum(IF(repeats, paid, paid - 1))",
    )
    refunds = payments.filter("amount < 0").selectExpr(
        "* EXCEPT (amount)", "-amount AS amount"
    )
    daily_refunds = aggregate(refunds, [*SERIES_KEY, "date"], refunds="count(*)")
    return (
        aggregate(
            duplicates.join(daily_refunds, list(SERIES_KEY), "left"),
            duplicates.columns,
            refunds="sum(IF(date >= first_date, refunds, 0))",
        )
        .filter("refunds < surplus_payments")
        .selectExpr("*", "amount * (surplus_payments - refunds) AS outstanding")
    )


def find_new_or_dormant_suppliers(
    payments: DataFrame,
    thresholds: DataFrame,
    supplier_groups: DataFrame,
    dormancy_days: int = 365,
) -> DataFrame:
    """Return daily totals above the threshold paid to 'new' or 'dormant' suppliers.

    ``supplier_groups`` maps each name variant to a canonical ``group_name``, output as ``supplier``.
    A supplier is dormant after ``dormancy_days`` with no payment from that department under any
    variant. It counts as new only once the department has that many days of history.
    """
    purchases = filter_purchases(payments)
    aliases = supplier_groups.filter("supplier != group_name").select(
        "supplier", "group_name"
    )
    resolved_purchases = join_lookup(
        purchases, aliases, ["supplier"], "left"
    ).selectExpr(
        "department", "coalesce(group_name, supplier) AS supplier", "date", "amount"
    )
    daily_totals = compute_totals(
        resolved_purchases, "department", "supplier", "date"
    ).selectExpr(
        "*",
        "lag(date) OVER (PARTITION BY supplier, department ORDER BY date) AS last_paid",
    )
    above_threshold = anomalies.with_threshold(daily_totals, thresholds).filter(
        "spend > threshold"
    )
    history_start = aggregate(purchases, ["department"], records_from="min(date)")
    return (
        join_lookup(above_threshold, history_start, ["department"])
        .filter(f"datediff(date, coalesce(last_paid, records_from)) > {dormancy_days}")
        .selectExpr(
            *daily_totals.columns, "IF(last_paid IS NULL, 'new', 'dormant') AS standing"
        )
    )


def detect_threshold_bunching(
    payments: DataFrame, thresholds: DataFrame, band_ratio: float = 1.05
) -> DataFrame:
    """Compare observed and expected payment counts just under each department's threshold.

    Amounts are bucketed into geometric bands with ratio ``band_ratio``. Density falls as amounts
    grow, so even without bunching the band under the threshold holds more payments than the one
    over it. This baseline slope is estimated from the outer bands on both sides. An excess over
    the baseline suggests that amounts are being set to avoid review.
    """
    max_ratio = band_ratio ** (_OUTER_BANDS + 1)
    near_threshold = (
        anomalies.with_threshold(payments, thresholds.filter("threshold > 0"))
        .selectExpr("*", "double(amount) / double(threshold) AS ratio")
        .filter(f"ratio > {1 / max_ratio}D AND ratio <= {max_ratio}D")
    )
    band_counts = aggregate(
        near_threshold,
        ["department", "threshold"],
        further_under=f"count_if(ratio <= {1 / band_ratio}D)",
        just_under=f"count_if(ratio > {1 / band_ratio}D AND amount <= threshold)",
        just_over=f"count_if(amount > threshold AND ratio <= {band_ratio}D)",
        further_over=f"count_if(ratio > {band_ratio}D)",
    )

    def build_log_ratio_expr(prefix: str) -> str:
        return f"ln(({prefix}_under + 0.5D) / ({prefix}_over + 0.5D))"

    def build_variance_expr(prefix: str) -> str:
        return f"(1 / ({prefix}_under + 0.5D) + 1 / ({prefix}_over + 0.5D))"

    # Distance, in bands, between the midpoints of the lower and upper outer ranges.
    band_distance = _OUTER_BANDS + 2
    baseline_log_ratio = f"({build_log_ratio_expr('further')} / {band_distance})"
    std_error = f"sqrt({build_variance_expr('just')} + {build_variance_expr('further')} / {band_distance**2})"
    return band_counts.filter("just_under + just_over > 0").selectExpr(
        "* EXCEPT (further_under, further_over)",
        f"(just_under + just_over) / (1 + exp(-{baseline_log_ratio})) AS expected_under",
        f"({build_log_ratio_expr('just')} - {baseline_log_ratio}) / {std_error} AS z_score",
        f"z_score > {BUNCHING_MIN_Z_SCORE} AND just_under / expected_under > {1 + BUNCHING_MIN_EXCESS} bunched",
    )
