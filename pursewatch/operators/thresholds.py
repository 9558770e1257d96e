"""Derive high-payment thresholds from ledger data instead of configuring them manually."""

from pyspark.sql import DataFrame

from pursewatch.functions.dates import month_label
from pursewatch.operators.anomalies import with_threshold
from pursewatch.primitives.grouping import (
    aggregate,
    filter_purchases,
    with_month_number,
)
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.quantiles import (
    compute_exact_quantiles,
    nearest_position_sql,
)
from pursewatch.primitives.storage import materialise

HIGH_QUANTILE = 0.95
STALE_AFTER_MONTHS = 3
MIN_PAYMENTS_FOR_IQR = 10
IQR_MULTIPLIER = 3

_QUARTILES = {"quartile_25": 0.25, "quartile_75": 0.75}


def calibrate(payments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compare each department's exact 95th percentile with its current threshold.

    The result includes the number of payments flagged by each. A threshold is ``stale`` if it is
    missing, or if the latest payment is more than three months after its calculation date.
    """
    new_thresholds = compute_exact_quantiles(
        payments, ["department"], {"new_threshold": HIGH_QUANTILE}
    )
    comparison = new_thresholds.drop("transactions").join(
        thresholds.withColumnRenamed("threshold", "old_threshold"), "department", "left"
    )
    return aggregate(
        join_lookup(payments, comparison, ["department"]),
        ["department"],
        sample_rows="count(*)",
        old_threshold="max(old_threshold)",
        new_threshold="max(new_threshold)",
        flagged_old="count_if(amount > old_threshold)",
        flagged_new="count_if(amount > new_threshold)",
        stale=f"coalesce(max(date) > add_months(max(calculated_on), {STALE_AFTER_MONTHS}), true)",
        last_date="max(date)",
    )


def refresh_stale_thresholds(
    thresholds: DataFrame, calibration: DataFrame
) -> DataFrame:
    """Upsert recalibrated thresholds for stale departments, dated as of their latest payment."""
    updates = calibration.filter("stale").selectExpr(
        "department", "new_threshold AS threshold", "last_date AS calculated_on"
    )
    return thresholds.join(updates, "department", "left_anti").unionByName(updates)


def backtest_trailing_thresholds(
    payments: DataFrame, lookback_months: int = 8
) -> DataFrame:
    """Backtest each month against the department's 95th percentile over the preceding months."""
    keys = ["department", "month_no"]
    with_month = with_month_number(payments)
    target_months_sql = f"""transform(sequence(month_no + 1, month_no + {lookback_months}),
                                 later -> struct(department AS payer, later AS judged_month))"""
    trailing_thresholds = compute_exact_quantiles(
        with_month, keys, {"threshold": HIGH_QUANTILE}, target_months_sql
    ).selectExpr(
        "payer AS department",
        "judged_month AS month_no",
        "transactions AS history",
        "threshold",
    )
    results = aggregate(
        join_lookup(with_month, trailing_thresholds, keys, "left"),
        keys,
        history_rows="coalesce(max(history), 0)",
        threshold="max(threshold)",
        transactions="count(*)",
        flagged="count_if(amount > threshold)",
        flagged_spend="sum(IF(amount > threshold, amount, 0))",
    )
    return results.select(
        "department", month_label("month_no").alias("month"), *results.columns[2:]
    )


def find_supplier_outliers(
    payments: DataFrame, thresholds: DataFrame, max_window_rows: int = 50_000
) -> DataFrame:
    """Return payments more than three interquartile ranges above their supplier's upper quartile.

    Suppliers are evaluated per department and need at least ten payments. Groups of up to
    ``max_window_rows`` rows are sorted in a single window. To avoid skew, larger groups get the
    same exact quartiles from bucket counts, so their rows stay distributed across the cluster.
    """
    keys = ["department", "supplier"]
    purchases = filter_purchases(payments).select("payment_id", *keys, "amount")
    skewed_keys = materialise(
        aggregate(purchases, keys, size="count(*)")
        .filter(f"size > {max_window_rows}")
        .select(keys)
    )
    if skewed_keys.isEmpty():
        with_quartiles = _with_sorted_quartiles(purchases)
    else:
        skewed_rows = join_lookup(purchases, skewed_keys, keys, "left_semi")
        non_skewed_rows = join_lookup(purchases, skewed_keys, keys, "left_anti")
        with_quartiles = _with_sorted_quartiles(non_skewed_rows).unionByName(
            join_lookup(
                skewed_rows,
                compute_exact_quantiles(skewed_rows, keys, _QUARTILES),
                keys,
            )
        )
    outliers = with_quartiles.selectExpr(
        "*", f"quartile_75 + {IQR_MULTIPLIER} * (quartile_75 - quartile_25) AS fence"
    ).filter(f"transactions >= {MIN_PAYMENTS_FOR_IQR} AND amount > fence")
    return with_threshold(outliers, thresholds, "left").selectExpr(
        "payment_id",
        "amount",
        *_QUARTILES,
        "fence",
        "coalesce(amount > threshold, false) AS already_high",
    )


def _with_sorted_quartiles(purchases: DataFrame) -> DataFrame:
    partition_clause = "PARTITION BY supplier, department"
    ranked = purchases.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY amount) - 1 AS place",
        f"count(*) OVER ({partition_clause}) AS transactions",
    )
    return ranked.selectExpr(
        "* EXCEPT (place)",
        *(
            f"max(IF(place = {nearest_position_sql(quantile, 'transactions')}, amount, NULL)) "
            f"OVER ({partition_clause}) AS {name}"
            for name, quantile in _QUARTILES.items()
        ),
    )
