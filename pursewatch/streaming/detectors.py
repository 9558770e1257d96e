"""Streaming versions of the standard anomaly detectors, sharing their logic with the batch jobs.

Anomalies are based on payment date and cover the full history, so late data is never dropped and
state grows with the number of keys. State is therefore stored off-heap in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pursewatch.operators import anomalies
from pursewatch.operators.anomalies import DEFAULT_LIMITS, SERIES_KEY, AnomalyLimits
from pursewatch.operators.categories import classify
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.storage import materialise
from pursewatch.schemas import ANOMALIES_SCHEMA, ANOMALY_COLUMNS
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.sources.sinks import append_batch, read_batches
from pursewatch.streaming.runner import RunningJob, start

ALERTS_SCHEMA = """payment_id bigint, department string, supplier string, date date, amount decimal(18,2),
            category string, excess decimal(19,2), details string"""
SUPPLIER_TOTALS_SCHEMA = (
    "department string, supplier string, transactions bigint, spend decimal(28,2)"
)

# Maximum number of departments in a pushed-down IN filter. Above this, only the join filters rows.
_MAX_FILTER_DEPARTMENTS = 200


def start_high_payment_alerts(
    payments: DataFrame,
    thresholds: DataFrame,
    lookup: DataFrame,
    keywords: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Append one row to ``alerts`` for each high payment, in the micro-batch where it arrives."""
    alerts_dir = f"{output_dir}/alerts"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        high_payments = classify(
            anomalies.high_payments(batch_df, thresholds), lookup, keywords
        )
        alerts = high_payments.selectExpr("*", "amount - threshold AS excess")
        append_batch(alerts.to(StructType.fromDDL(ALERTS_SCHEMA)), alerts_dir, batch_id)

    input_df = payments.select(
        "payment_id", *SERIES_KEY, "date", "expense_type", "description"
    )
    return RunningJob(
        start(input_df, process_batch, output_dir, every),
        lambda: read_batches(payments.sparkSession, alerts_dir, ALERTS_SCHEMA),
    )


def duplicate_patterns(
    payments: DataFrame,
    output_dir: str,
    every: str | None = None,
    limits: AnomalyLimits = DEFAULT_LIMITS,
) -> RunningJob:
    """Upsert new and changed duplicate patterns into ``findings``.

    The state holds each series' count and distinct dates, so a late payment can flag a series
    whose other payments arrived much earlier. Flags are never retracted.
    """
    series = anomalies.payment_series(payments)
    findings = anomalies.detect_duplicate_patterns(series, limits).selectExpr(
        *ANOMALY_COLUMNS
    )
    table = KeyedTable.like(findings, f"{output_dir}/findings", SERIES_KEY)
    return RunningJob(start(findings, table.upsert, output_dir, every), table.read)


def start_concentration_detection(
    payments: DataFrame,
    output_dir: str,
    every: str | None = None,
    limits: AnomalyLimits = DEFAULT_LIMITS,
) -> RunningJob:
    """Maintain ``flags`` with the supplier concentration findings for all payments received.

    A payment to one supplier changes every other supplier's share in that department. The state
    therefore also holds department totals, and each micro-batch reads the stored
    ``supplier_totals`` once, for the affected departments. Payments are never reread.
    """
    spark = payments.sparkSession
    key_columns = ["department", "supplier"]
    exploded = payments.selectExpr(
        *key_columns, "amount", "explode(array(false, true)) AS overall"
    )
    running_totals = aggregate(
        exploded.withColumn("supplier", F.expr("IF(overall, NULL, supplier)")),
        [*key_columns, "overall"],
        transactions="count(*)",
        spend="sum(amount)",
    )
    totals_table = KeyedTable(
        spark,
        f"{output_dir}/supplier_totals",
        SUPPLIER_TOTALS_SCHEMA,
        key_columns,
        key_columns[:1],
    )
    flags_table = KeyedTable(
        spark, f"{output_dir}/flags", ANOMALIES_SCHEMA, ["anomaly_type", *key_columns]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_totals = materialise(batch_df)
        totals_table.upsert(changed_totals.filter("NOT overall"), batch_id)
        department_totals = changed_totals.filter("overall").select(
            "department", "transactions", "spend"
        )
        supplier_totals = totals_table.read()
        department_names = [
            row.department
            for row in department_totals.take(_MAX_FILTER_DEPARTMENTS + 1)
        ]
        if (
            len(department_names) <= _MAX_FILTER_DEPARTMENTS
            and None not in department_names
        ):
            supplier_totals = supplier_totals.filter(
                F.col("department").isin(department_names)
            )
        new_flags = anomalies.concentration_findings(
            supplier_totals, limits, department_totals
        )
        previous_flags = flags_table.read(before=batch_id)
        changed_departments = department_totals.select("department")
        unchanged_flags = join_lookup(
            previous_flags, changed_departments, ["department"], "left_anti"
        )
        flags_table.replace(
            unchanged_flags.union(new_flags.select(*ANOMALY_COLUMNS)), batch_id
        )

    return RunningJob(
        start(running_totals, process_batch, output_dir, every), flags_table.read
    )
