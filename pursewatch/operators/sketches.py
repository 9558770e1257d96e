"""Approximate aggregations using fixed-size, mergeable sketches built in a single pass."""

from pyspark.sql import DataFrame

from pursewatch.functions.dates import month_label
from pursewatch.primitives.grouping import aggregate, with_month_number

PERCENTILES = (25, 50, 75, 95)

# At these sizes, KLL rank error is under 0.2% and HyperLogLog standard error is 0.8%.
_KLL_SIZE = 2000
_HLL_BITS = 14

# At most 66 suppliers can each have 1.5% of the rows; count error is under 0.1% of all rows.
_FREQUENT_MIN_SHARE = 0.015
_MAX_ITEMS_REPORTED = 100
_MAX_ITEMS_TRACKED = 5000


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate amount percentiles per department and month, per department, and overall.

    A null month or department marks a rollup row. Rollups merge the monthly sketches, so each
    payment is sketched only once.
    """
    monthly_sketches = aggregate(
        with_month_number(payments),
        ["department", "month_no"],
        transactions="count(*)",
        sketch=f"kll_sketch_agg_double(double(amount), {_KLL_SIZE})",
    ).withColumn("month", month_label("month_no"))
    rollup_rows = monthly_sketches.selectExpr(
        "stack(3, department, month, department, NULL, NULL, NULL) AS (department, month)",
        "transactions",
        "sketch",
    )
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    merge_sql = f"kll_merge_agg_double(sketch, {_KLL_SIZE})"
    quantiles = aggregate(
        rollup_rows,
        ["department", "month"],
        transactions="sum(transactions)",
        estimates=f"kll_sketch_get_quantile_double({merge_sql}, array({ranks_sql}))",
    )
    return quantiles.selectExpr(
        "*",
        f"inline(arrays_zip(array{PERCENTILES}, estimates)) AS (percentile, estimate)",
    ).select("department", "month", "percentile", "transactions", "estimate")


def build_supplier_sketches(payments: DataFrame) -> DataFrame:
    """Return a row count and HyperLogLog sketch of non-empty suppliers per department and month."""
    return aggregate(
        with_month_number(payments),
        ["department", "month_no"],
        transactions="count(*)",
        sketch=f"hll_sketch_agg(nullif(supplier, ''), {_HLL_BITS})",
    )


def update_supplier_sketches(sketches: DataFrame, new_payments: DataFrame) -> DataFrame:
    """Merge an incremental load into existing sketches without rescanning earlier payments."""
    return aggregate(
        sketches.unionByName(build_supplier_sketches(new_payments)),
        ["department", "month_no"],
        transactions="sum(transactions)",
        sketch="hll_union_agg(sketch)",
    )


def estimate_distinct_suppliers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct suppliers per department."""

    def rolling_union_sql(months_preceding: str) -> str:
        window = f"PARTITION BY department ORDER BY month_no RANGE {months_preceding} PRECEDING"
        return f"hll_union_agg(sketch) OVER ({window})"

    windowed_sketches = sketches.withColumn(
        "month", month_label("month_no")
    ).selectExpr(
        "*",
        "sketch AS month_suppliers",
        f"{rolling_union_sql('11')} AS year_suppliers",
        f"{rolling_union_sql('UNBOUNDED')} AS suppliers_to_date",
    )
    # An unmerged sketch's estimate depends on insertion order. Union each sketch with itself so
    # that the estimate depends only on the set of supplier names.
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in ("month_suppliers", "year_suppliers", "suppliers_to_date")
    )
    return windowed_sketches.selectExpr(
        "department", "month", "transactions", *estimate_exprs
    )


def estimate_frequent_suppliers(payments: DataFrame) -> DataFrame:
    """Return non-empty suppliers that account for about 1.5% or more of a department's rows.

    Suppliers above 2% are always included and those below 1% never are. Only one sketch per task
    and department is shuffled, regardless of supplier cardinality.
    """
    top_suppliers = aggregate(
        payments,
        ["department"],
        department_rows="count(*)",
        frequent=f"approx_top_k(coalesce(supplier, ''), {_MAX_ITEMS_REPORTED}, {_MAX_ITEMS_TRACKED})",
    )
    return (
        top_suppliers.selectExpr("*", "inline(frequent) AS (supplier, estimated_rows)")
        .filter(
            f"supplier != '' AND estimated_rows > department_rows * {_FREQUENT_MIN_SHARE}"
        )
        .select("department", "supplier", "department_rows", "estimated_rows")
    )
