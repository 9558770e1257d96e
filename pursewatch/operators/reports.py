"""Spend reports: summary metrics, rankings and drill-down totals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pursewatch.functions.dates import month_label, month_number
from pursewatch.functions.money import percent
from pursewatch.primitives.grouping import (
    aggregate,
    roll_up,
    compute_totals,
    with_month_number,
)
from pursewatch.primitives.joins import with_scalars
from pursewatch.primitives.quantiles import (
    AMOUNT_BAND_SQL,
    DISTRIBUTION_QUANTILES,
    compute_exact_quantiles,
)
from pursewatch.primitives.ranking import top_rows
from pursewatch.primitives.sizing import repartition_by_row_count
from pursewatch.primitives.storage import materialise, run_concurrently
from pursewatch.schemas import UNCATEGORISED

DEFAULT_TOP_N = 5
CUBE_DIMENSIONS = ("department", "expense_area", "category", "year")

# Each task holds a copy of its suppliers' cells for every grouping set.
CUBE_CELLS_PER_TASK = 50_000


@dataclass(frozen=True)
class LedgerAggregates:
    """Precomputed aggregates shared by reports to avoid rescanning the ledger.

    ``per_supplier`` holds totals per department and supplier. ``distribution`` is a single row with
    the min, max, quartiles, median and 95th percentile of all amounts, or empty if there are none.
    ``cells`` is optional and holds totals that can be rolled up by month, category or both.
    """

    per_supplier: DataFrame
    distribution: DataFrame
    cells: DataFrame | None = None


def compute_ledger_aggregates(
    payments: DataFrame, with_cells: bool = False, **extra_aggregations: str
) -> LedgerAggregates:
    """Compute the shared aggregates, adding any ``extra_aggregations`` to the supplier totals."""

    def compute_supplier_totals() -> DataFrame:
        supplier_totals = aggregate(
            payments,
            ["department", "supplier"],
            transactions="count(*)",
            spend="sum(amount)",
            first_date="min(date)",
            last_date="max(date)",
            negatives="count_if(amount < 0)",
            zeros="count_if(amount = 0)",
            **extra_aggregations,
        )
        return materialise(supplier_totals)

    def compute_distribution_and_cells() -> tuple[DataFrame, DataFrame | None]:
        cells = histogram = None
        if with_cells:
            cells = materialise(
                compute_monthly_totals(
                    payments.selectExpr("*", AMOUNT_BAND_SQL), "category", "band"
                )
            )
            banded_cells = cells.filter("band IS NOT NULL")
            histogram = aggregate(banded_cells, ["band"], held="sum(transactions)")
        amounts = payments.filter("amount IS NOT NULL")
        quantiles = compute_exact_quantiles(
            amounts, [], DISTRIBUTION_QUANTILES, histogram=histogram
        )
        return materialise(quantiles.drop("transactions")), cells

    per_supplier, distribution_and_cells = run_concurrently(
        payments.sparkSession, compute_supplier_totals, compute_distribution_and_cells
    )
    return LedgerAggregates(per_supplier, *distribution_and_cells)


def compute_monthly_totals(payments: DataFrame, *keys: str) -> DataFrame:
    """Compute totals grouped by calendar month of payment and any additional ``keys``."""
    return compute_totals(with_month_number(payments), "month_no", *keys)


def amount_distribution(classified: DataFrame) -> DataFrame:
    """Compute exact amount quantiles overall, per department and per category."""
    scopes_expr = """array(struct('overall' AS scope, '' AS name),
                      struct('department' AS scope, department AS name),
                      struct('category' AS scope, category AS name))"""
    return compute_exact_quantiles(
        classified, ["department", "category"], DISTRIBUTION_QUANTILES, scopes_expr
    )


def overview(digest: LedgerAggregates) -> DataFrame:
    """Return one row of summary metrics, or no rows if the ledger is empty.

    ``months_covered`` spans the first to the last month, including months without payments.
    """
    per_supplier = digest.per_supplier
    ledger_totals = aggregate(
        per_supplier,
        [],
        start_date="min(first_date)",
        end_date="max(last_date)",
        total_transactions="sum(transactions)",
        total_spend_gbp="sum(spend)",
        unique_departments="count(DISTINCT department)",
        negative_transactions="sum(negatives)",
        zero_value_transactions="sum(zeros)",
    ).filter("total_transactions > 0")
    supplier_stats = aggregate(
        roll_up(per_supplier, "supplier"),
        [],
        unique_suppliers="count(*)",
        largest="max(spend)",
    )
    return (
        with_scalars(
            with_scalars(ledger_totals, supplier_stats),
            digest.distribution.select("median"),
        )
        .withColumn(
            "months_covered", month_number("end_date") - month_number("start_date") + 1
        )
        .withColumn("largest_supplier_share_pct", percent("largest", "total_spend_gbp"))
        .selectExpr(
            "start_date",
            "end_date",
            "months_covered",
            "total_transactions",
            "total_spend_gbp",
            "double(total_spend_gbp) / total_transactions AS average_transaction_value",
            "median AS median_transaction_value",
            "unique_suppliers",
            "unique_departments",
            "double(total_spend_gbp) / months_covered AS average_monthly_spend_gbp",
            "negative_transactions",
            "zero_value_transactions",
            "largest_supplier_share_pct",
        )
    )


def top_by_spend(
    group_totals: DataFrame, key: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top groups by spend from totals per ``key``, with shares of the grand total."""
    top_groups = top_rows(group_totals, [F.desc("spend"), key], limit)
    grand_totals = aggregate(
        group_totals, [], all_rows="sum(transactions)", all_spend="sum(spend)"
    )
    shares = _share_columns("all_spend", "all_rows")
    return with_scalars(top_groups, grand_totals).select(
        "rank", *group_totals.columns, *shares
    )


def top_departments(per_supplier: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top departments by spend from totals per department and supplier."""
    department_totals = aggregate(
        per_supplier,
        ["department"],
        unique_suppliers="count(*)",
        transactions="sum(transactions)",
        spend="sum(spend)",
    )
    return top_by_spend(department_totals, "department", limit)


def category_spend(per_category: DataFrame, by: str = "spend") -> DataFrame:
    """Rank category totals by the ``by`` column and add their percentage shares."""
    rank = F.row_number().over(Window.orderBy(F.desc(by), "category")).alias("rank")
    return per_category.select(
        "category", rank, "transactions", "spend", *_share_columns()
    )


def monthly_trends(per_month: DataFrame) -> DataFrame:
    """Rank the output of ``compute_monthly_totals`` oldest first and add percentage shares.

    Only months with payments are included.
    """
    return per_month.select(
        month_label("month_no").alias("period"),
        F.expr("row_number() OVER (ORDER BY month_no) AS rank"),
        "transactions",
        "spend",
        *_share_columns(),
    )


def compute_uncategorised_rate(per_category: DataFrame) -> DataFrame:
    """Reduce category totals to one row with the count and percentage of uncategorised payments."""
    uncategorised_expr = (
        f"coalesce(sum(IF(category = '{UNCATEGORISED}', transactions, 0)), 0)"
    )
    return per_category.select(
        F.expr(f"{uncategorised_expr} AS uncategorised_transactions"),
        percent(uncategorised_expr, "sum(transactions)").alias("uncategorised_pct"),
    )


def spend_cube(classified: DataFrame) -> DataFrame:
    """Compute totals and exact supplier counts for every grouping set of ``CUBE_DIMENSIONS``.

    A null dimension means all values. Sums are rolled up from the finest-grained cells. Counting
    distinct suppliers that way would shuffle each supplier once per cell it appears in, so cells
    are instead repartitioned by supplier and deduplicated within each partition, leaving only a
    final row count. The partition count scales with the number of cells to bound memory per task.
    """
    payments_with_dimensions = classified.fillna("", ["expense_area"]).withColumn(
        "year", F.year("date")
    )
    base_cells = materialise(
        aggregate(
            payments_with_dimensions,
            ["supplier", *CUBE_DIMENSIONS],
            transactions="count(*)",
            spend="sum(amount)",
            refunds="sum(least(amount, 0))",
        )
    )
    sum_exprs = {name: f"sum({name})" for name in ("transactions", "spend", "refunds")}
    expanded_totals = _expand_grouping_sets(
        aggregate(base_cells, CUBE_DIMENSIONS, **sum_exprs), *sum_exprs
    )
    partitioned_cells = repartition_by_row_count(
        base_cells, CUBE_CELLS_PER_TASK, "supplier"
    )
    supplier_counts = aggregate(
        _expand_grouping_sets(partitioned_cells, "supplier").distinct(),
        CUBE_DIMENSIONS,
        suppliers="count(*)",
    )
    combined = expanded_totals.unionByName(supplier_counts, allowMissingColumns=True)
    return aggregate(
        combined, CUBE_DIMENSIONS, **sum_exprs, unique_suppliers="sum(suppliers)"
    )


def _expand_grouping_sets(cells: DataFrame, *kept: str) -> DataFrame:
    """Explode each cell into one row per grouping set, preserving partitioning unlike ``cube``."""
    grouping_sets_expr = (
        f"explode(sequence(0, {2 ** len(CUBE_DIMENSIONS) - 1})) AS subset"
    )
    return cells.selectExpr("*", grouping_sets_expr).selectExpr(
        *kept,
        *(
            f"IF(getbit(subset, {bit}) = 1, {name}, NULL) AS {name}"
            for bit, name in enumerate(CUBE_DIMENSIONS)
        ),
    )


def _share_columns(
    all_spend: str = "sum(spend) OVER ()", all_rows: str = "sum(transactions) OVER ()"
) -> list[Column]:
    """Return columns for a group's percentage of total spend and transactions.

    The defaults use unpartitioned windows, which suit small inputs such as months or categories.
    """
    return [
        percent("spend", all_spend).alias("pct_of_total_spend"),
        percent("transactions", all_rows).alias("pct_of_total_transactions"),
    ]
