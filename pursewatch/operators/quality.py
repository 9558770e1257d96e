"""Data quality checks and department-level profiling for payments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.dates import month_label
from pursewatch.functions.money import percent, percent_or_null
from pursewatch.operators.reports import LedgerAggregates, compute_ledger_aggregates
from pursewatch.primitives.grouping import (
    aggregate,
    fill_months,
    get_month_range,
    with_month_number,
)
from pursewatch.primitives.joins import join_lookup, with_scalars
from pursewatch.schemas import STANDARD_COLUMNS
from pursewatch.sources.tables import create_literal_table

USEFUL_DESCRIPTION_LENGTH = 10
LATE_AFTER_DAYS = 60

# Wrap supplier in a struct so that null counts as a distinct value.
DISTINCT_SUPPLIERS_SQL = "count(DISTINCT struct(supplier))"

_FINDINGS_SCHEMA = (
    "check_name string, level string, affected bigint, pct double, message string"
)


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that fails for rows matching ``condition``.

    ``message`` is a format string that takes the count and percentage of failing rows.
    """

    name: str
    level: str
    condition: str
    message: str


ROW_CHECKS = (
    *(
        RowCheck(
            f"null_{name}", "issue", f"{name} IS NULL", f"{name}: %s null values (%s%%)"
        )
        for name in ("department", "date", "amount", "supplier")
    ),
    *(
        RowCheck(
            f"empty_{name}",
            "warning",
            f"{name} = ''",
            f"{name}: %s empty strings (%s%%)",
        )
        for name in ("department", "expense_type", "supplier")
    ),
    RowCheck(
        "negative_amount",
        "warning",
        "amount < 0",
        "Negative amounts: %s (%s%%) - likely refunds",
    ),
    RowCheck("zero_amount", "warning", "amount = 0", "Zero amounts: %s (%s%%)"),
)

_CHECK_COUNTS = {check.name: f"count_if({check.condition})" for check in ROW_CHECKS}

# Extra aggregations that validation requires in LedgerAggregates.
QUALITY_COUNTS = {
    **_CHECK_COUNTS,
    "description_null": "count_if(description IS NULL)",
    "description_empty": "count_if(description = '')",
    "description_short": f"count_if(length(description) < {USEFUL_DESCRIPTION_LENGTH})",
}


@dataclass(frozen=True)
class QualityReport:
    """Single-row ``metrics``, row counts per department (descending), and all ``findings``."""

    metrics: DataFrame
    departments: DataFrame
    findings: DataFrame


def validate(
    payments: DataFrame, aggregates: LedgerAggregates | None = None
) -> QualityReport:
    """Build a data quality report. If standard columns are missing, that is the only finding.

    Pass ``aggregates`` computed with ``QUALITY_COUNTS`` to scan the payments only once.
    """
    missing_columns = [
        name for name in STANDARD_COLUMNS if name not in payments.columns
    ]
    if not missing_columns:
        aggregates = aggregates or compute_ledger_aggregates(payments, **QUALITY_COUNTS)
        department_counts = aggregate(
            aggregates.per_supplier, ["department"], transactions="sum(transactions)"
        ).orderBy(F.desc("transactions"), "department")
        findings = _build_row_findings(aggregates.per_supplier).union(
            _check_transaction_number_uniqueness(payments)
        )
        return QualityReport(_compute_metrics(aggregates), department_counts, findings)
    spark = payments.sparkSession
    schema_issue = (
        "missing_columns",
        "issue",
        None,
        None,
        f"Missing columns: {missing_columns}",
    )
    return QualityReport(
        payments.selectExpr("count(*) AS total_rows"),
        create_literal_table(spark, [], "department string, transactions bigint"),
        create_literal_table(spark, [schema_issue], _FINDINGS_SCHEMA),
    )


def run_quality_checks(payments: DataFrame) -> DataFrame:
    """Return one row per failed check. Null checks are issues; all others are warnings."""
    check_counts = aggregate(payments, [], transactions="count(*)", **_CHECK_COUNTS)
    return _build_row_findings(check_counts).union(
        _check_transaction_number_uniqueness(payments)
    )


def profile_departments(payments: DataFrame) -> DataFrame:
    """Profile each department's payments, ranked by descending row count.

    Includes the date range and counts of suppliers, missing text, and negative and zero amounts.
    """
    profile = aggregate(
        payments,
        ["department"],
        transactions="count(*)",
        first_date="min(date)",
        last_date="max(date)",
        unique_suppliers=DISTINCT_SUPPLIERS_SQL,
        null_suppliers="count_if(supplier IS NULL)",
        empty_suppliers="count_if(supplier = '')",
        null_expense_types="count_if(expense_type IS NULL)",
        empty_expense_types="count_if(expense_type = '')",
        negative_amounts="count_if(amount < 0)",
        zero_amounts="count_if(amount = 0)",
        useful=f"count_if(length(description) >= {USEFUL_DESCRIPTION_LENGTH})",
    ).withColumn("useful_description_pct", percent("useful", "transactions"))
    return profile.selectExpr(
        "department",
        "row_number() OVER (ORDER BY transactions DESC, department) AS rank",
        "* EXCEPT (department, useful)",
    )


def repeated_transaction_numbers(payments: DataFrame) -> DataFrame:
    """Return duplicate transaction numbers with distinct department, supplier and date counts.

    A single supplier and date indicates a multi-line invoice, multiple dates a recurring payment,
    and multiple departments an ID collision. Distinct counts are expensive, so they are computed
    only for duplicated numbers.
    """
    key = ["transaction_number"]
    duplicate_keys = (
        aggregate(payments, key, uses="count(*)").filter("uses > 1").select(key)
    )
    lines = payments.select(*key, "department", "supplier", "date", "amount")
    return aggregate(
        join_lookup(lines, duplicate_keys, key, "left_semi"),
        key,
        occurrences="count(*)",
        departments="count(DISTINCT department)",
        suppliers=DISTINCT_SUPPLIERS_SQL,
        dates="count(DISTINCT date)",
        spend="sum(amount)",
    )


def publication_coverage(payments: DataFrame) -> DataFrame:
    """Return publication status and delay for every department and month in the ledger.

    Delay is the number of days from the end of the payment's month to its load date.
    """
    payments_with_delay = with_month_number(payments).selectExpr(
        "*", "datediff(date(loaded_at), last_day(date)) AS delay"
    )
    published_months = aggregate(
        payments_with_delay,
        ["department", "month_no"],
        transactions="count(*)",
        files="count(DISTINCT source_file)",
        first_delay_days="min(delay)",
        last_delay_days="max(delay)",
        late_rows=f"count_if(delay > {LATE_AFTER_DAYS})",
    )
    return (
        fill_months(
            published_months, ["department"], get_month_range(payments_with_delay)
        )
        .withColumn("month", month_label("month_no"))
        .selectExpr(
            "department",
            "month",
            "coalesce(transactions, 0) AS transactions",
            "coalesce(files, 0) AS files",
            "transactions IS NULL AS missing",
            "first_delay_days",
            "last_delay_days",
            "coalesce(late_rows, 0) AS late_rows",
        )
    )


def _compute_metrics(aggregates: LedgerAggregates) -> DataFrame:
    """Return one row of counts, date range, description quality and exact amount statistics.

    ``description_useful`` subtracts empty descriptions twice (as empty and as short) and is
    retained for comparison with earlier reports. ``useful_corrected`` is the correct count.
    """
    metric_exprs = {
        "total_rows": "coalesce(sum(transactions), 0)",
        "negative_amounts": "coalesce(sum(negatives), 0)",
        "zero_amounts": "coalesce(sum(zeros), 0)",
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
        "unique_suppliers": DISTINCT_SUPPLIERS_SQL,
        "description_null": "coalesce(sum(description_null), 0)",
        "description_empty": "coalesce(sum(description_empty), 0)",
        "description_short": "coalesce(sum(description_short), 0)",
    }
    ledger_totals = aggregate(
        aggregates.per_supplier, [], **metric_exprs, amount_total="sum(spend)"
    )
    corrected_useful_expr = "total_rows - description_null - description_short"
    legacy_useful_expr = f"{corrected_useful_expr} - description_empty"
    return (
        with_scalars(ledger_totals, aggregates.distribution)
        .withColumn("useful_pct", percent_or_null(legacy_useful_expr, "total_rows"))
        .selectExpr(
            *metric_exprs,
            f"{legacy_useful_expr} AS description_useful",
            "useful_pct",
            f"{corrected_useful_expr} AS useful_corrected",
            "min AS amount_min",
            "quartile_25 AS amount_q25",
            "median AS amount_median",
            "quartile_75 AS amount_q75",
            "percentile_95 AS amount_q95",
            "max AS amount_max",
            "amount_total",
        )
    )


def _build_row_findings(check_counts: DataFrame) -> DataFrame:
    """Sum ``transactions`` and failure counts across groups; return one row per failed check."""
    sum_exprs = {name: f"sum({name})" for name in _CHECK_COUNTS}
    stack_args = ", ".join(
        f"'{check.name}', '{check.level}', {check.name}, '{check.message}'"
        for check in ROW_CHECKS
    )
    message_args = "format_number(affected, 0), format_number(pct, 2)"
    return (
        aggregate(check_counts, [], total="sum(transactions)", **sum_exprs)
        .selectExpr(
            "total",
            f"stack({len(ROW_CHECKS)}, {stack_args}) AS (check_name, level, affected, wording)",
        )
        .filter("affected > 0")
        .selectExpr(
            "check_name",
            "level",
            "affected",
            "affected / total * 100 AS pct",
            f"printf(wording, {message_args}) AS message",
        )
    )


def _check_transaction_number_uniqueness(payments: DataFrame) -> DataFrame:
    """Return a warning row if any transaction number occurs more than once."""
    duplicate_stats = aggregate(
        aggregate(payments, ["transaction_number"], uses="count(*)"),
        [],
        total="sum(uses)",
        numbers="count_if(uses > 1)",
        affected="sum(IF(uses > 1, uses, 0))",
    )
    return duplicate_stats.filter("affected > 0").selectExpr(
        "'repeated_number' AS check_name",
        "'warning' AS level",
        "affected",
        "affected / total * 100 AS pct",
        """printf('Duplicate transaction numbers: %s IDs with %s total occurrences',
                  format_number(numbers, 0), format_number(affected, 0)) AS message""",
    )
