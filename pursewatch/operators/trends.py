"""Detect unusual changes in spend over time."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.dates import month_label
from pursewatch.functions.money import percent
from pursewatch.primitives.grouping import (
    aggregate,
    fill_months,
    get_month_range,
    with_month_number,
)
from pursewatch.primitives.joins import join_lookup, with_scalars
from pursewatch.primitives.ranking import top_per_group
from pursewatch.primitives.storage import materialise

# The financial year runs from April to March; January is month 0.
_FINANCIAL_YEAR_OFFSET_MONTHS = 3


def detect_trend_alerts(
    classified: DataFrame, baseline_months: int = 6, factor: int = 2
) -> DataFrame:
    """Detect surges and drops in monthly spend per department and category.

    The baseline is the mean of the preceding ``baseline_months`` months and must be positive. A
    surge is above ``baseline * factor`` and a drop is below ``baseline / factor``. A month without
    payments counts as 0.
    """
    series_keys = ["department", "category"]
    monthly_spend = materialise(
        aggregate(
            with_month_number(classified),
            [*series_keys, "month_no"],
            spend="sum(amount)",
        )
    )
    baseline_window = f"""OVER (PARTITION BY department, category ORDER BY month_no
                       ROWS BETWEEN {baseline_months} PRECEDING AND 1 PRECEDING)"""
    return (
        fill_months(monthly_spend, series_keys, get_month_range(monthly_spend))
        .fillna(0, ["spend"])
        .selectExpr(
            "*",
            f"spend * {baseline_months} AS scaled",
            f"sum(spend) {baseline_window} AS recent",
            f"count(*) {baseline_window} AS months_known",
        )
        .filter(f"months_known = {baseline_months} AND recent > 0")
        .filter(f"scaled > recent * {factor} OR scaled * {factor} < recent")
        .select(
            *series_keys,
            month_label("month_no").alias("month"),
            F.expr("IF(scaled > recent, 'surge', 'drop') AS direction"),
            "spend",
            F.expr(f"double(recent) / {baseline_months} AS baseline"),
            percent("scaled - recent", "recent").alias("change_pct"),
        )
    )


def year_end_surge(
    classified: DataFrame, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Compare March spend with the mean of the other 11 months in each complete financial year."""
    with_periods = with_month_number(classified).selectExpr(
        "*",
        f"int(floor((month_no - {_FINANCIAL_YEAR_OFFSET_MONTHS}) / 12)) AS financial_year",
    )
    yearly_spend = aggregate(
        with_periods,
        ["department", "category", "financial_year"],
        year_spend="sum(amount)",
        march_spend="sum(IF(month(date) = 3, amount, 0))",
    )
    non_march_sql = "(year_spend - march_spend)"
    return (
        with_scalars(yearly_spend, get_month_range(with_periods))
        .filter(
            f"financial_year * 12 + {_FINANCIAL_YEAR_OFFSET_MONTHS} BETWEEN first_month AND last_month - 11"
        )
        .selectExpr(
            *yearly_spend.columns,
            f"IF({non_march_sql} > 0, double(march_spend * 11) / double({non_march_sql}), NULL) AS march_ratio",
            f"{non_march_sql} > 0 AND march_spend * 11 > {non_march_sql} * {factor:f} AS surge",
        )
    )


def rank_supplier_spend_changes(payments: DataFrame, limit: int = 5) -> DataFrame:
    """Rank the largest supplier spend increases and decreases in each department.

    Compares the ledger's last 12 months with the previous 12. Each row also includes the
    department's net change.
    """
    with_month = with_month_number(payments)
    recent_payments = (
        with_scalars(with_month, get_month_range(with_month))
        .selectExpr("*", "(last_month - month_no) div 12 AS years_ago")
        .filter("years_ago <= 1")
        .fillna("", ["supplier"])
    )
    supplier_changes = materialise(
        aggregate(
            recent_payments,
            ["department", "supplier"],
            previous_spend="sum(IF(years_ago = 1, amount, 0))",
            current_spend="sum(IF(years_ago = 0, amount, 0))",
        )
        .selectExpr("*", "current_spend - previous_spend AS change")
        .filter("change != 0")
    )
    top_changes = top_per_group(
        supplier_changes.selectExpr("*", "IF(change > 0, 'rise', 'fall') AS direction"),
        ["department", "direction"],
        [F.abs("change").desc(), "supplier"],
        limit,
    )
    department_changes = aggregate(
        supplier_changes, ["department"], department_change="sum(change)"
    )
    return join_lookup(top_changes, department_changes, ["department"]).select(
        "department",
        "direction",
        "rank",
        *supplier_changes.columns[1:],
        "department_change",
    )
