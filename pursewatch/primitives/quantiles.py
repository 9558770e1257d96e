"""Exact quantiles of payment amounts, without a full sort of any group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup

MEDIAN = "median"
DISTRIBUTION_QUANTILES = {
    "min": 0.0,
    "quartile_25": 0.25,
    "median": MEDIAN,
    "quartile_75": 0.75,
    "percentile_95": 0.95,
    "max": 1.0,
}

# Log-scale bands preserve amount order and are each about 3% wide, so there are fewer than 2,700.
AMOUNT_BAND_SQL = "int(sign(amount) * log1p(abs(double(amount)) * 100) * 32) AS band"


def nearest_position_sql(fraction: float, size: str) -> str:
    """Return SQL for the zero-based position of a quantile among ``size`` ascending values."""
    return f"bigint(floor(({size} - 1) * {fraction} + 0.5))"


def compute_exact_quantiles(
    payments: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float | str],
    groups_sql: str | None = None,
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with ``transactions`` and a column for each entry of ``quantiles``.

    A fraction selects the amount at the nearest position; ``MEDIAN`` is the middle amount or the
    mean of the middle two. Rows are grouped by ``keys``. For overlapping groups, ``groups_sql``
    maps those keys to an array of structs, one for each group the payments belong to.

    The first pass builds a histogram of narrow amount bands to locate the band containing each
    target position. The second ranks only the distinct amounts in those bands, which are bounded
    by the band's width in pennies regardless of row count. To skip the first pass, supply a
    ``histogram`` with the row count (``held``) per key and band (see ``AMOUNT_BAND_SQL``).
    """
    positions = {
        name: _quantile_positions_sql(quantile) for name, quantile in quantiles.items()
    }
    banded = payments.selectExpr(*keys, "amount", AMOUNT_BAND_SQL)
    if histogram is None:
        histogram = aggregate(banded, [*keys, "band"], held="count(*)")
    group_keys = list(keys)
    if groups_sql:
        exploded = histogram.selectExpr("*", f"inline({groups_sql})")
        group_keys = exploded.columns[len(histogram.columns) :]
        histogram = exploded

    partition_clause = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    window_prefix = (
        f"{partition_clause} ORDER BY band RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    target_bands = histogram.selectExpr(
        "* EXCEPT (held)",
        f"coalesce(sum(held) OVER ({window_prefix} 1 PRECEDING), 0) AS below",
        f"sum(held) OVER ({window_prefix} CURRENT ROW) AS through",
        f"sum(held) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS transactions",
    ).filter(
        " OR ".join(
            _contains_position_sql(position)
            for exprs in positions.values()
            for position in exprs
        )
    )

    amount_counts = aggregate(
        join_lookup(banded, target_bands, [*keys, "band"]),
        [*group_keys, "transactions", "below", "amount"],
        held="count(*)",
    )
    band_window = f"PARTITION BY {', '.join([*group_keys, 'below'])} ORDER BY amount"
    ranked = amount_counts.selectExpr(
        "* EXCEPT (below)", f"below + sum(held) OVER ({band_window}) AS through"
    ).selectExpr("*", "through - held AS below")
    quantile_exprs = {
        name: _mean_at_positions_sql(exprs) for name, exprs in positions.items()
    }
    return aggregate(ranked, [*group_keys, "transactions"], **quantile_exprs)


def _quantile_positions_sql(quantile: float | str) -> tuple[str, ...]:
    if quantile == MEDIAN:
        return "(transactions - 1) div 2", "transactions div 2"
    return (nearest_position_sql(quantile, "transactions"),)


def _contains_position_sql(position: str) -> str:
    return f"({position} >= below AND {position} < through)"


def _mean_at_positions_sql(positions: Sequence[str]) -> str:
    amounts = [
        f"max(IF({_contains_position_sql(position)}, amount, NULL))"
        for position in positions
    ]
    return amounts[0] if len(amounts) == 1 else f"({' + '.join(amounts)}) / 2"
