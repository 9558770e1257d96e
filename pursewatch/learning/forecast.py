"""Monthly spend forecasts by department.

Spend is modelled as a per-department level multiplied by a growth trend and monthly seasonality.
One department has too little history to estimate trend and seasonality, so these are pooled across
departments. The ledger is aggregated once, and the fit runs on one row per department and month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.dates import month_label
from pursewatch.primitives.grouping import aggregate, fill_months, with_month_number
from pursewatch.primitives.storage import materialise

HORIZON_MONTHS = 6
LEVEL_MONTHS = 12

# Shrink the growth and seasonal effects towards zero when there is little history.
_GROWTH_SHRINKAGE = 500
_SEASON_SHRINKAGE = 12

# When estimating the level, cap each month at this multiple of the department's median month.
_SPIKE_FACTOR = 2


def forecast_spend(payments: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast each department's last ('backtest') and next ('future') ``horizon`` months.

    Backtest forecasts use only earlier payments. ``year_before``, the spend twelve months
    earlier, is the seasonal naive baseline. Departments without recent history get a forecast of 0.
    """
    monthly_spend = materialise(
        aggregate(
            with_month_number(payments), ["department", "month_no"], spend="sum(amount)"
        )
    )
    month_range = monthly_spend.selectExpr(
        f"least(min(month_no), max(month_no) - {horizon - 1}) AS first_month",
        f"max(month_no) + {horizon} AS last_month",
    )
    by_dept = "PARTITION BY department"
    months = (
        fill_months(monthly_spend, ["department"], month_range)
        .selectExpr(
            "department",
            "month_no",
            "coalesce(double(spend), 0) AS actual",
            f"coalesce(double(lag(spend, 12) OVER ({by_dept} ORDER BY month_no)), 0) AS year_before",
            f"count(spend) OVER ({by_dept} ORDER BY month_no) > 0 AS started",
            f"month_no - max(month_no) OVER ({by_dept}) AS from_end",
        )
        .selectExpr(
            "*",
            f"""stack(2, 'backtest', from_end + {2 * horizon}, 'future', from_end + {horizon})
                AS (kind, ahead)""",
        )
        .filter(f"ahead <= {horizon}")
    )
    return (
        _with_forecast(months)
        .filter("ahead > 0")
        .withColumn("month", month_label("month_no"))
        .withColumn("actual", F.expr("IF(kind = 'future', NULL, actual)"))
        .select("department", "month", "kind", "actual", "year_before", "forecast")
    )


def _with_forecast(months: DataFrame) -> DataFrame:
    """Fit one model per ``kind`` on months with ``ahead <= 0`` and add ``forecast`` to all rows."""
    kind_window = "OVER (PARTITION BY kind)"
    dept_window = "OVER (PARTITION BY kind, department)"
    season_window = "OVER (PARTITION BY kind, month_no % 12)"
    is_observed = "ahead <= 0 AND actual > 0"
    is_recent = f"started AND ahead BETWEEN {1 - LEVEL_MONTHS} AND 0"
    return (
        months.selectExpr(
            "*",
            f"IF({is_observed}, ln(actual), NULL) AS y",
            f"IF({is_observed}, ahead, NULL) AS x",
        )
        .selectExpr(
            "*", f"y - avg(y) {dept_window} AS dy", f"x - avg(x) {dept_window} AS dx"
        )
        .selectExpr(
            "*",
            f"""coalesce(sum(dx * dy) {kind_window} / (sum(dx * dx) {kind_window} + {_GROWTH_SHRINKAGE}), 0)
                AS growth""",
        )
        .selectExpr(
            "*",
            f"""exp(growth * ahead + coalesce(median(dy - growth * dx) {season_window}, 0)
                    * count(dy) {season_window} / (count(dy) {season_window} + {_SEASON_SHRINKAGE})) AS shape""",
        )
        .selectExpr("*", f"IF({is_recent}, actual / shape, NULL) AS level")
        .selectExpr(
            "*", f"{_SPIKE_FACTOR} * median(nullif(abs(level), 0)) {dept_window} AS cap"
        )
        .selectExpr("*", "IF(abs(level) > cap, sign(level) * cap, level) AS tamed")
        .selectExpr("*", f"shape * coalesce(avg(tamed) {dept_window}, 0) AS forecast")
    )
