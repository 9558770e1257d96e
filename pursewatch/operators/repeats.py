"""Detection of duplicate, recurring, refunded and split payments.

These functions avoid pairwise comparisons. Each first aggregates the ledger to one row per key and
day, so window sizes are bounded by the date range even if a skewed key holds a third of all
payments. Results are joined back to individual payments where needed.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame

from pursewatch.operators.anomalies import (
    DEFAULT_LIMITS,
    DATE_GAPS_EXPR,
    SERIES_KEY,
    AnomalyLimits,
    payment_series,
    duplicate_pattern_condition,
    with_threshold,
)
from pursewatch.primitives.grouping import aggregate, filter_purchases, compute_totals
from pursewatch.primitives.joins import join_lookup

# Minimum and maximum gap in days between instalments of a recurring payment.
CADENCES = {"weekly": (6, 8), "monthly": (26, 35)}
MIN_INSTALMENTS = 3


def find_duplicate_bursts(
    payments: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Sessionise equal payments into bursts and compute the amount overpaid in each.

    A burst continues while each payment is within ``limits.window_days`` of the previous one.
    """
    join_key = [*SERIES_KEY, "date"]
    purchases = filter_purchases(payments).select(
        *join_key, "payment_id", "transaction_number"
    )
    series_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY date)"
    continues_burst = f"datediff(date, get(dates, place - 1)) <= {limits.window_days}"
    burst_starts = (
        payment_series(purchases)
        .filter(duplicate_pattern_condition(limits))
        .selectExpr("*", "posexplode(dates) AS (place, date)")
        .selectExpr(
            *join_key,
            f"max(IF({continues_burst}, NULL, date)) {series_window} AS first_date",
        )
    )
    bursts = aggregate(
        join_lookup(purchases, burst_starts, join_key),
        [*SERIES_KEY, "first_date"],
        first_payment_id="min(IF(date = first_date, payment_id, NULL))",
        last_date="max(date)",
        transactions="count(*)",
        distinct_numbers="count(DISTINCT nullif(transaction_number, ''))",
    )
    return bursts.filter("transactions > 1").selectExpr(
        "first_payment_id",
        "* EXCEPT (first_payment_id)",
        "amount * (transactions - 1) AS excess_amount",
    )


def recurring_payments(
    payments: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find equal weekly or monthly payments and flag those that match the duplicate pattern."""
    cadence_cases = " ".join(
        f"WHEN array_min(gaps) >= {min_gap} AND array_max(gaps) <= {max_gap} THEN '{name}'"
        for name, (min_gap, max_gap) in CADENCES.items()
    )
    return (
        payment_series(filter_purchases(payments))
        .filter(f"size(dates) >= {MIN_INSTALMENTS}")
        .selectExpr("*", f"{DATE_GAPS_EXPR} AS gaps")
        .selectExpr(
            *SERIES_KEY,
            f"CASE {cadence_cases} END AS cadence",
            "bigint(size(dates)) AS instalments",
            "array_min(dates) AS first_date",
            "array_max(dates) AS last_date",
            "count - size(dates) AS extra_rows",
            f"{duplicate_pattern_condition(limits)} AS flagged_as_duplicate",
        )
        .filter("cadence IS NOT NULL")
    )


def cross_department_duplicates(
    payments: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find payments with the same supplier and amount in another department within the window.

    ``partners`` counts the matching payments, and ``match_id`` is the closest by date, with ties
    broken by lowest ID. Only the two departments with the lowest IDs on each day can provide the
    best match, so only they are collected as candidates.
    """
    join_key = ["supplier", "amount", "department", "date"]
    purchases = filter_purchases(payments).select("payment_id", *join_key)
    partition_by = "PARTITION BY amount, supplier"
    window_days = limits.window_days
    date_frame = f"ORDER BY unix_date(date) RANGE BETWEEN {window_days} PRECEDING AND {window_days} FOLLOWING"
    matches = (
        aggregate(purchases, join_key, payments="count(*)", first_id="min(payment_id)")
        .selectExpr(
            "*",
            f"min(department) OVER ({partition_by}) < max(department) OVER ({partition_by}) AS shared",
        )
        .filter("shared")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_by}, date ORDER BY first_id) <= 2 AS offered",
        )
        .selectExpr(
            *join_key,
            f"""sum(payments) OVER ({partition_by} {date_frame})
                - sum(payments) OVER ({partition_by}, department {date_frame}) AS partners""",
            f"""collect_list(IF(offered, struct(date, first_id, department), NULL))
                OVER ({partition_by} {date_frame}) AS offers""",
        )
        .filter("partners > 0")
        .selectExpr(
            *join_key,
            "partners",
            """array_min(transform(
                filter(offers, offer -> offer.department != department),
                offer -> struct(abs(datediff(offer.date, date)) AS days_apart,
                                offer.first_id AS id, offer.department AS department))) AS best""",
        )
    )
    return join_lookup(purchases, matches, join_key).selectExpr(
        "payment_id",
        *SERIES_KEY,
        "partners",
        "best.id AS match_id",
        "best.department AS match_department",
        "best.days_apart AS days_apart",
    )


def find_near_duplicates(
    payments: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find payments that match a recent payment except for a small difference in amount.

    A candidate has the same department, supplier and expense type, falls on the same day or within
    the lookback window, and differs by at most ``tolerance`` times the payment's amount. Candidates
    are ranked by closest amount, then latest date, then lowest ID.

    Each amount is exploded to every day on which it can match. With a day's candidates sorted by
    amount, the closest is an adjacent row, so ``lag`` and ``lead`` replace pairwise comparisons.
    """
    match_columns = ["department", "supplier", "expense_type"]
    join_key = [*match_columns, "day", "amount"]
    blocking_key = ["block_hash", *match_columns, "period", "band"]
    purchases = (
        filter_purchases(payments)
        .fillna("", ["expense_type"])
        .selectExpr("payment_id", *match_columns, "unix_date(date) AS day", "amount")
    )
    daily_amounts = aggregate(purchases, join_key, first_id="min(payment_id)")
    candidates = aggregate(
        _explode_candidate_blocks(
            daily_amounts, match_columns, limits.window_days, float(tolerance)
        ),
        [*blocking_key, "offered_on", "amount"],
        asks="bool_or(at_home AND day = offered_on)",
        offer_age="offered_on - max(day)",
        offer_id="max_by(first_id, day)",
    )
    amount_window = f"OVER (PARTITION BY day_hash, {', '.join(blocking_key)}, offered_on ORDER BY amount)"
    neighbours = candidates.selectExpr(
        "*", "xxhash64(block_hash, offered_on) AS day_hash"
    ).selectExpr(
        "*",
        f"lag(struct(offer_age, offer_id, amount)) {amount_window} AS below",
        f"lead(struct(offer_age, offer_id, amount)) {amount_window} AS above",
    )
    neighbour_matches_sql = ", ".join(
        f"""IF(abs(amount - {neighbour}.amount) <= amount * {tolerance:f},
               struct(abs(amount - {neighbour}.amount) AS distance, {neighbour} AS offer), NULL)"""
        for neighbour in ("below", "above")
    )
    matches = (
        neighbours.filter("asks")
        .selectExpr(
            *match_columns,
            "offered_on AS day",
            "amount",
            f"least({neighbour_matches_sql}).offer AS best",
        )
        .filter("best IS NOT NULL")
    )
    return join_lookup(purchases, matches, join_key).selectExpr(
        "payment_id",
        "best.offer_id AS match_id",
        "amount",
        "amount - best.amount AS difference",
        "best.offer_age AS days_apart",
    )


def _explode_candidate_blocks(
    daily_amounts: DataFrame,
    match_columns: list[str],
    window_days: int,
    tolerance: float,
) -> DataFrame:
    """Assign rows to date and amount blocks, and explode them to each day on which they can match.

    Blocking reduces skew from a dominant supplier. Rows near a boundary are replicated into the
    adjacent block, and ``at_home`` marks a row's own amount band. Blocks with one distinct amount
    (the vast majority) are dropped first, and days with no payment in the block are pruned. Pruning
    uses a 64-bit mask of days, which allows false positives but no false negatives.
    """
    period_days = 2 * (window_days + 1)
    log_tolerance = -math.log1p(-tolerance) * 1.001

    def build_band_expr(offset: float) -> str:
        return f"floor((ln(double(amount)) + {offset}D) / {8 * log_tolerance}D)"

    blocking_key_sql = ", ".join([*match_columns, "period", "band"])
    # A hash sorts much faster than strings. At worst, a collision retains an extra block.
    block_window = "OVER (PARTITION BY block_hash)"
    periods_expr = f"sequence(floor(day / {period_days}), floor((day + {window_days}) / {period_days}))"
    first_day_expr = f"int(greatest(day, period * {period_days}))"
    last_day_expr = f"int(least(day + {window_days}, (period + 1) * {period_days} - 1))"
    return (
        daily_amounts.selectExpr(
            "*",
            f"explode(sequence({build_band_expr(-log_tolerance)}, {build_band_expr(log_tolerance)})) AS band",
        )
        .selectExpr(
            "*",
            f"band = {build_band_expr(0.0)} AS at_home",
            f"explode({periods_expr}) AS period",
        )
        .selectExpr("*", f"xxhash64({blocking_key_sql}) AS block_hash")
        .selectExpr(
            "*",
            f"min(amount) {block_window} < max(amount) {block_window} AS varied",
            f"bit_or(IF(at_home AND day = {first_day_expr}, 1L << day, 0)) {block_window} AS asking_days",
        )
        .filter("varied AND asking_days != 0")
        .selectExpr(
            "*", f"explode(sequence({first_day_expr}, {last_day_expr})) AS offered_on"
        )
        .filter("asking_days & (1L << offered_on) != 0")
    )


def match_refunds(payments: DataFrame) -> DataFrame:
    """Match each refund to the latest payment of the opposite amount on or before its date, if any.

    Department and supplier must match, ties are broken by highest ID, and one payment can match
    several refunds. Only payments whose key has a refund are included in this as-of join.
    """
    join_key = [*SERIES_KEY, "date"]
    refunds = payments.filter("amount < 0").selectExpr(
        "payment_id AS refund_id", "department", "supplier", "-amount AS amount", "date"
    )
    refunds_with_supplier = refunds.filter("supplier != ''")
    candidate_purchases = join_lookup(
        filter_purchases(payments).select("payment_id", *join_key),
        refunds_with_supplier.select(*SERIES_KEY).distinct(),
        SERIES_KEY,
        "left_semi",
    )
    daily_activity = aggregate(
        candidate_purchases.unionByName(
            refunds_with_supplier, allowMissingColumns=True
        ),
        join_key,
        paid_id="max(payment_id)",
        refunds="count(refund_id)",
    )
    partition_by = f"PARTITION BY {', '.join(SERIES_KEY)}"
    payment_expr = "IF(paid_id IS NULL, NULL, struct(date, paid_id))"
    original_payments = (
        daily_activity.selectExpr(
            "*", f"max({payment_expr}) OVER ({partition_by} ORDER BY date) AS original"
        )
        .filter("refunds > 0 AND original IS NOT NULL")
        .selectExpr(
            *join_key,
            "original.paid_id AS original_id",
            "datediff(date, original.date) AS days_to_refund",
            f"sum(refunds) OVER ({partition_by}, original.paid_id) AS refunds_on_original",
        )
    )
    return join_lookup(refunds, original_payments, join_key, "left").selectExpr(
        "refund_id",
        "-amount AS amount",
        "original_id",
        "days_to_refund",
        "refunds_on_original",
    )


def split_payments(
    payments: DataFrame, thresholds: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find dates when a supplier's recent payments exceed the threshold only in total.

    Only payments above half the threshold are considered, so any two of them exceed it.
    """
    candidates = with_threshold(payments.filter("supplier != ''"), thresholds).filter(
        "2 * amount > threshold AND amount <= threshold"
    )
    rolling_window = f"""OVER (PARTITION BY department, supplier ORDER BY unix_date(date)
                       RANGE BETWEEN {limits.window_days} PRECEDING AND CURRENT ROW)"""
    return (
        compute_totals(candidates, "department", "supplier", "date", "threshold")
        .selectExpr(
            "department",
            "supplier",
            "date",
            f"min(date) {rolling_window} AS first_date",
            f"sum(transactions) {rolling_window} AS transactions",
            f"sum(spend) {rolling_window} AS total_amount",
            "threshold",
        )
        .filter("transactions > 1")
    )
