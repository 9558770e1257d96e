"""Learned high-payment thresholds (ceilings) for each supplier and type of spend."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pursewatch.operators.thresholds import HIGH_QUANTILE
from pursewatch.primitives.grouping import aggregate, get_month_range, with_month_number
from pursewatch.primitives.joins import join_lookup, with_scalars
from pursewatch.primitives.storage import materialise

# Each effect's grouping columns and shrinkage: the group size at which its mean gets 50% weight.
EFFECTS = (
    (("department", "category"), 20),
    (("supplier",), 5),
    (("expense_type",), 20),
)

_INPUT_COLUMNS = [name for columns, _ in EFFECTS for name in columns]

# Log amounts are summed as fixed-point integers, so the fit does not depend on row order.
_LOG_SCALE = 1000
_LOG_AMOUNT = f"bigint(ln(amount) * {_LOG_SCALE})"


@dataclass(frozen=True)
class CeilingModel:
    """Model of log(ceiling) as ``intercept`` plus one effect per table (0 for unseen groups)."""

    intercept: float | None
    effects: tuple[DataFrame, ...]

    def score(self, classified: DataFrame) -> DataFrame:
        """Add each payment's ``ceiling``, which is null if the model had no training data."""
        if self.intercept is None:
            return classified.selectExpr("*", "double(NULL) AS ceiling")
        scored = classified.selectExpr("*", f"{self.intercept}D AS estimate")
        for (columns, shrinkage), group_stats in zip(
            EFFECTS, self.effects, strict=True
        ):
            scored = join_lookup(scored, group_stats, columns, "left").selectExpr(
                *classified.columns,
                f"estimate + coalesce(group_sum / (group_rows + {shrinkage}), 0) AS estimate",
            )
        # Log amounts were truncated, so add one unit to cover an amount exactly at the threshold.
        ceiling_expr = f"exp((estimate + 1) / {_LOG_SCALE}) AS ceiling"
        return scored.selectExpr(*classified.columns, ceiling_expr)


def fit(classified: DataFrame, quantile: float = HIGH_QUANTILE) -> CeilingModel:
    """Fit a model of the given quantile of positive amounts.

    Effects are fitted sequentially on the log scale and shrunk towards 0 for small groups. The
    margin added to the intercept is the quantile of the leave-one-out residuals, so it is wide
    enough for out-of-sample payments.
    """
    cells = materialise(
        aggregate(
            classified, _INPUT_COLUMNS, rows="count(*)", rest=f"sum({_LOG_AMOUNT})"
        )
    )
    (mean,) = cells.selectExpr("sum(rest) div sum(rows)").first()
    if mean is None:
        return CeilingModel(None, ())
    cells = cells.selectExpr(*_INPUT_COLUMNS, "rows", f"rest - rows * {mean}L AS rest")
    residuals = classified.selectExpr(
        *_INPUT_COLUMNS, f"{_LOG_AMOUNT} - {mean}L AS error"
    )
    effects = []
    for columns, shrinkage in EFFECTS:
        group_stats = aggregate(
            cells, columns, group_rows="sum(rows)", group_sum="sum(rest)"
        )
        effects.append(materialise(group_stats))
        cells = join_lookup(cells, effects[-1], columns).selectExpr(
            *_INPUT_COLUMNS,
            "rows",
            f"rest - rows * (group_sum div (group_rows + {shrinkage})) AS rest",
        )
        residuals = join_lookup(residuals, effects[-1], columns).selectExpr(
            *_INPUT_COLUMNS,
            f"error - (group_sum - error) / (group_rows - 1 + {shrinkage}) AS error",
        )
    # Rounding leaves only a few thousand distinct residuals, keeping the exact percentile cheap.
    (margin,) = residuals.selectExpr(f"percentile(rint(error), {quantile})").first()
    return CeilingModel(mean + margin, tuple(effects))


def flag_recent_payments(classified: DataFrame, scored_months: int = 6) -> DataFrame:
    """Flag recent positive payments that exceed ceilings fitted on all earlier months."""
    with_months = with_month_number(classified)
    recent_expr = f"last_month - month_no < {scored_months} AS recent"
    positive_payments = materialise(
        with_scalars(with_months.filter("amount > 0"), get_month_range(with_months))
        .selectExpr("payment_id", "amount", *_INPUT_COLUMNS, recent_expr)
        .fillna("")
    )
    model = fit(positive_payments.filter("NOT recent"))
    return model.score(positive_payments.filter("recent")).selectExpr(
        "payment_id",
        "amount",
        "ceiling",
        "coalesce(amount > ceiling, false) AS flagged",
    )
