"""Streaming aggregation of payment totals and data quality metrics.

Publishers report up to a year late and no rows may be dropped, so there is no watermark. State
size is bounded by the number of calendar periods instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.operators.categories import classify
from pursewatch.operators.quality import USEFUL_DESCRIPTION_LENGTH
from pursewatch.operators.refresh import TOTALS_KEY
from pursewatch.primitives.grouping import aggregate
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.streaming.runner import RunningJob, start

CATEGORY_TOTALS_SCHEMA = """department string, month string, category string, transactions bigint,
                     spend decimal(38,2), largest_payment decimal(18,2)"""

_QUALITY_CHECKS = {
    "missing_suppliers": "coalesce(supplier, '') = ''",
    "missing_expense_types": "coalesce(expense_type, '') = ''",
    "negative_amounts": "amount < 0",
    "zero_amounts": "amount = 0",
    "poor_descriptions": f"coalesce(length(description), 0) < {USEFUL_DESCRIPTION_LENGTH}",
}


def category_spend(
    payments: DataFrame,
    lookup: DataFrame,
    keywords: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain ``totals`` by department, payment month and category.

    The output table serves as the state. Each micro-batch is added to the preceding table
    version, so a replayed batch is not double-counted.
    """
    table = KeyedTable(
        payments.sparkSession,
        f"{output_dir}/totals",
        CATEGORY_TOTALS_SCHEMA,
        TOTALS_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = classify(batch_df, lookup, keywords).selectExpr(
            "department",
            "date_format(date, 'yyyy-MM') AS month",
            "category",
            "1L AS transactions",
            "amount AS spend",
            "amount AS largest_payment",
            "true AS changed",
        )
        previous_totals = table.read(before=batch_id).selectExpr(
            "*", "false AS changed"
        )
        updated_totals = aggregate(
            increments.unionByName(previous_totals),
            TOTALS_KEY,
            transactions="sum(transactions)",
            spend="sum(spend)",
            largest_payment="max(largest_payment)",
            changed="bool_or(changed)",
        )
        table.upsert(updated_totals.filter("changed"), batch_id)

    input_df = payments.select(
        "department", "date", "amount", "expense_type", "description"
    )
    return RunningJob(start(input_df, process_batch, output_dir, every), table.read)


def start_quality_monitoring(
    payments: DataFrame, output_dir: str, every: str | None = None, period_days: int = 7
) -> RunningJob:
    """Maintain department quality metrics in ``periods``, over windows that slide daily at midnight."""
    window = F.window("loaded_at", f"{period_days} days", "1 day")
    key_columns = ["department", "period_start"]
    # Evaluate the checks first so that only the flags are replicated across overlapping windows.
    quality_flags = payments.selectExpr(
        "department",
        "loaded_at",
        *(f"{condition} AS {name}" for name, condition in _QUALITY_CHECKS.items()),
    )
    metrics = aggregate(
        quality_flags.withColumn("period_start", window["start"].cast("date")),
        key_columns,
        transactions="count(*)",
        **{name: f"count_if({name})" for name in _QUALITY_CHECKS},
    )
    table = KeyedTable.like(metrics, f"{output_dir}/periods", key_columns)
    return RunningJob(start(metrics, table.upsert, output_dir, every), table.read)
