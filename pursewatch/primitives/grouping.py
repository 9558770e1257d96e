"""Aggregation and filtering helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.dates import month_number
from pursewatch.primitives.joins import with_scalars


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute each SQL aggregate in ``measures``, aliased to its keyword."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def compute_totals(payments: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count (``transactions``) and net amount (``spend``) per group."""
    return aggregate(payments, keys, transactions="count(*)", spend="sum(amount)")


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    return aggregate(totals, keys, transactions="sum(transactions)", spend="sum(spend)")


def filter_purchases(payments: DataFrame) -> DataFrame:
    """Keep payments with a positive amount and a non-empty supplier."""
    return payments.filter("amount > 0 AND supplier != ''")


def with_month_number(payments: DataFrame) -> DataFrame:
    """Add ``month_no``, derived from ``date`` rather than the stored ``month`` string."""
    return payments.withColumn("month_no", month_number("date"))


def get_month_range(df: DataFrame) -> DataFrame:
    """Return one row with the min and max ``month_no`` as ``first_month`` and ``last_month``."""
    return aggregate(df, [], first_month="min(month_no)", last_month="max(month_no)")


def fill_months(
    monthly: DataFrame, keys: Sequence[str], month_range: DataFrame
) -> DataFrame:
    """Fill each series' missing months in ``month_range`` with rows that have null measures.

    ``monthly`` has one row per ``keys`` and ``month_no``. Each row also emits the missing months
    after it, and the first row of a series emits those before it, which avoids a calendar join.
    """
    series_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month_no)"
    measures = [name for name in monthly.columns if name not in (*keys, "month_no")]
    return (
        with_scalars(monthly, month_range)
        .selectExpr(
            "*",
            f"IF(row_number() {series_window} = 1, first_month, month_no) AS fill_from",
            f"coalesce(lead(month_no) {series_window} - 1, last_month) AS fill_to",
        )
        .selectExpr("*", "explode(sequence(fill_from, fill_to)) AS filled")
        .selectExpr(
            *keys,
            "filled AS month_no",
            *(f"IF(filled = month_no, {name}, NULL) AS {name}" for name in measures),
        )
    )
