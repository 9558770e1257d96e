"""Measure supplier concentration within departments and supplier overlap between them."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.dates import month_label
from pursewatch.functions.money import percent, percent_or_null, share_above
from pursewatch.operators.anomalies import DEFAULT_LIMITS, AnomalyLimits
from pursewatch.primitives.grouping import (
    aggregate,
    filter_purchases,
    roll_up,
    compute_totals,
    with_month_number,
)
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.ranking import rank_all, top_per_group
from pursewatch.primitives.storage import materialise


def rolling_concentration(
    payments: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS, months: int = 12
) -> DataFrame:
    """Find suppliers over a concentration limit in the rolling window ending each payment month.

    Most suppliers cannot exceed a limit even when their all-time totals are compared with their
    department's smallest window totals. They are pruned, without affecting the result, before
    monthly totals are exploded into windows.
    """
    monthly = materialise(
        compute_totals(
            with_month_number(payments), "department", "supplier", "month_no"
        )
    )
    rolling_window = (
        f"OVER (PARTITION BY department ORDER BY month_no RANGE {months - 1} PRECEDING)"
    )
    period_totals = materialise(
        roll_up(monthly, "department", "month_no").selectExpr(
            "department",
            "month_no AS period",
            f"sum(transactions) {rolling_window} AS period_transactions",
            f"sum(spend) {rolling_window} AS period_spend",
        )
    )
    min_period_totals = aggregate(
        period_totals,
        ["department"],
        least_transactions="min(period_transactions)",
        least_spend="min(abs(nullif(period_spend, 0)))",
    )
    supplier_window = "OVER (PARTITION BY supplier, department)"
    candidates = (
        join_lookup(monthly, min_period_totals, ["department"])
        .selectExpr(
            "*",
            f"sum(transactions) {supplier_window} AS all_transactions",
            f"sum(abs(spend)) {supplier_window} AS all_spend",
        )
        .filter(
            share_above("all_spend", "least_spend", limits.spend_share)
            | share_above(
                "all_transactions", "least_transactions", limits.transaction_share
            )
        )
        .selectExpr(
            "*", f"explode(sequence(month_no, month_no + {months - 1})) AS period"
        )
    )
    join_key = ["department", "period"]
    return (
        join_lookup(roll_up(candidates, *join_key, "supplier"), period_totals, join_key)
        .filter(
            share_above("spend", "period_spend", limits.spend_share)
            | share_above(
                "transactions", "period_transactions", limits.transaction_share
            )
        )
        .select(
            "department",
            month_label("period").alias("month"),
            "supplier",
            "spend",
            "transactions",
            percent_or_null("spend", "period_spend").alias("spend_pct"),
            percent("transactions", "period_transactions").alias("transactions_pct"),
        )
    )


def market_concentration(classified: DataFrame) -> DataFrame:
    """Compute the top supplier, top-five share and HHI per department and category.

    The Herfindahl-Hirschman index (HHI) sums squared percent shares; a sole supplier scores 10,000.
    """
    market_key = ["department", "category"]
    supplier_spend = materialise(
        aggregate(
            filter_purchases(classified), [*market_key, "supplier"], spend="sum(amount)"
        )
    )
    markets = aggregate(
        supplier_spend,
        market_key,
        suppliers="count(*)",
        gross_spend="sum(spend)",
        concentration_index="sum(pow(spend, 2)) / pow(sum(spend), 2) * 10000",
    )
    top_suppliers = aggregate(
        top_per_group(supplier_spend, market_key, [F.desc("spend"), "supplier"], 5),
        market_key,
        top_supplier="min_by(supplier, rank)",
        top_spend="max(spend)",
        top_five_spend="sum(spend)",
    )
    return markets.join(top_suppliers, market_key).select(
        *market_key,
        "suppliers",
        "gross_spend",
        "top_supplier",
        percent("top_spend", "gross_spend").alias("top_share_pct"),
        percent("top_five_spend", "gross_spend").alias("top_five_pct"),
        "concentration_index",
    )


def rank_suppliers_by_spend(
    payments: DataFrame, core_share: Decimal = Decimal("0.8")
) -> DataFrame:
    """Rank suppliers by gross spend; ``core`` flags those needed to reach ``core_share``."""
    suppliers = aggregate(filter_purchases(payments), ["supplier"], spend="sum(amount)")
    return rank_all(suppliers, [F.desc("spend"), "supplier"], running=["spend"]).select(
        "supplier",
        "rank",
        F.col("spend").alias("gross_spend"),
        percent("running_spend", "overall_spend").alias("cumulative_pct"),
        F.expr(f"running_spend - spend < overall_spend * {core_share:f} AS core"),
    )


def find_shared_suppliers(classified: DataFrame) -> DataFrame:
    """Count shared suppliers and each side's spend on them, per category and department pair.

    Suppliers with the same set of buyers are pre-aggregated, so departments are paired once per
    set instead of once per supplier. ``overlap`` is the Jaccard index of the two supplier sets.
    """
    supplier_spend = aggregate(
        filter_purchases(classified),
        ["category", "supplier", "department"],
        spend="sum(amount)",
    ).selectExpr(
        "*",
        "sort_array(collect_set(department) OVER (PARTITION BY supplier, category)) AS buyers",
    )
    department_pairs = (
        aggregate(
            supplier_spend,
            ["category", "buyers", "department"],
            suppliers="count(*)",
            spend="sum(spend)",
        )
        .selectExpr(
            "*",
            "sum(suppliers) OVER (PARTITION BY category, department) AS own_suppliers",
        )
        .selectExpr("*", "explode(array_remove(buyers, department)) AS partner")
        .selectExpr(
            "*",
            "least(department, partner) AS department_a",
            "greatest(department, partner) AS department_b",
            "department < partner AS is_a",
        )
    )
    return aggregate(
        department_pairs,
        ["category", "department_a", "department_b"],
        shared_suppliers="sum(IF(is_a, suppliers, 0))",
        spend_a="sum(IF(is_a, spend, 0))",
        spend_b="sum(IF(is_a, 0, spend))",
        both_lists="max(IF(is_a, own_suppliers, 0)) + max(IF(is_a, 0, own_suppliers))",
    ).selectExpr(
        "* EXCEPT (both_lists)",
        "shared_suppliers / (both_lists - shared_suppliers) AS overlap",
    )
