"""Jobs for incrementally updating the stored ledger, totals and findings register.

Use the same ``output_dir`` for every run of a job. Its ``intake`` directory tracks which deliveries
have been parsed and applied, so later runs process only new ones.
"""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators import refresh, repeated_lines, republication, succession
from pursewatch.operators.anomalies import SERIES_KEY, detect_anomalies
from pursewatch.operators.categories import classify
from pursewatch.operators.intake import IntakeLog
from pursewatch.plans.common import (
    cast_decimals_to_double,
    classified_payments,
    resolve_output_folder,
)
from pursewatch.primitives.grouping import roll_up
from pursewatch.primitives.storage import (
    exists,
    materialise,
    materialise_result,
    run_concurrently,
)
from pursewatch.rules import RuleBook
from pursewatch.schemas import STANDARD_COLUMNS
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.sources.sinks import write_table, write_tables
from pursewatch.sources.tables import Tables
from pursewatch.updates import StoredLedger


def merge_republished_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge deliveries into a new version of the stored ``ledger``; return each file's outcome.

    The ledger is written in full once per version of the source payments. Later runs write only
    the rows of newly delivered files, and payment IDs remain stable.
    If ``output_dir`` is the data directory, all other jobs will then read the merged ledger.
    """
    tables = Tables(spark, data_dir)
    ledger = StoredLedger(
        tables, resolve_output_folder(spark, output_dir, "merge_republished_files")
    )
    deliveries = ledger.merge(tables.inbox)
    return cast_decimals_to_double(
        republication.summarise_merge(tables.first_load, ledger.read(), deliveries)
    )


def republication_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions added, removed or restated by republished files."""
    tables = Tables(spark, data_dir)
    deliveries = republication.load_republished_deliveries(
        tables.inbox, tables.layouts, tables.first_load
    )
    return cast_decimals_to_double(republication.changes(tables.first_load, deliveries))


def refresh_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly category ``totals`` with new deliveries; return old and new values.

    Per-file partial aggregates are also stored. As long as the ledger and rules are unchanged,
    later runs reuse those aggregates and classify only the new deliveries.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "refresh_monthly_totals")
    intake_log = IntakeLog(spark, f"{output_path}/intake")
    totals = KeyedTable(
        spark, f"{output_path}/totals", refresh.TOTALS_SCHEMA, refresh.TOTALS_KEY
    )
    file_totals = KeyedTable(
        spark,
        f"{output_path}/per_file",
        refresh.FILE_TOTALS_SCHEMA,
        refresh.FILE_TOTALS_KEY,
    )
    input_version = tables.version(
        "payments", "department_layouts", "expense_type_rules", "category_keywords"
    )

    def initialise_totals() -> int:
        last_applied = (
            intake_log.applied("totals", input_version)
            if file_totals.exists()
            else None
        )
        if last_applied is None:
            file_totals.replace(
                refresh.compute_file_totals(classified_payments(tables))
            )
        if not totals.exists():
            totals.replace(roll_up(file_totals.read(), *refresh.TOTALS_KEY))
        return last_applied or 0

    last_applied, latest_batch = run_concurrently(
        spark,
        initialise_totals,
        lambda: intake_log.take_in(tables.inbox, tables.layouts, tables.first_load),
    )
    if last_applied < latest_batch:
        new_deliveries = intake_log.deliveries().since(last_applied)
        new_file_totals = refresh.compute_file_totals(
            classify(new_deliveries.payments, tables.lookup, tables.keywords)
        )
        file_totals.align(
            new_deliveries.replace_in(file_totals.read(), new_file_totals)
        )
    intake_log.mark_applied("totals", input_version, latest_batch)
    comparison = materialise(refresh.compare_totals(totals.read(), file_totals.read()))
    totals.upsert(
        comparison.filter("action != 'unchanged'"), delete_where="action = 'deleted'"
    )
    return cast_decimals_to_double(comparison)


def anomaly_changes_after_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored ``register`` after deliveries; return new, changed and resolved findings.

    As long as the ledger and thresholds are unchanged, only the series and departments affected
    by new deliveries are recomputed.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "anomaly_changes_after_load")
    intake_log = IntakeLog(spark, f"{output_path}/intake")
    register = KeyedTable(
        spark, f"{output_path}/register", refresh.REGISTER_SCHEMA, refresh.FINDING_KEY
    )
    input_version = tables.version(
        "payments", "department_layouts", "payment_thresholds"
    )
    # Ingestion writes a missing supplier as '', so fill existing nulls to group them together.
    base_ledger = tables.payments.select(*SERIES_KEY, "date", "source_file").fillna(
        "", ["supplier"]
    )

    def compute_findings(ledger: DataFrame) -> DataFrame:
        return refresh.build_open_findings(detect_anomalies(ledger, tables.thresholds))

    def initialise_register() -> int | None:
        if register.exists():
            return intake_log.applied("register", input_version)
        register.replace(compute_findings(base_ledger))
        return None

    last_applied, latest_batch = run_concurrently(
        spark,
        initialise_register,
        lambda: intake_log.take_in(tables.inbox, tables.layouts, tables.first_load),
    )
    deliveries = intake_log.deliveries()
    updated_ledger = deliveries.replace_in(base_ledger, deliveries.payments)
    if last_applied is None:
        previous_findings = register.read()
        current_findings = compute_findings(updated_ledger)
    else:
        all_versions = base_ledger.union(deliveries.lines.select(base_ledger.columns))
        changed_rows = deliveries.since(last_applied).replaced_in(all_versions)
        previous_findings, current_findings = refresh.recompute_affected_findings(
            changed_rows, updated_ledger, register.read(), tables.thresholds
        )
    changes = materialise(refresh.compare_findings(previous_findings, current_findings))
    register.upsert(refresh.build_register_updates(changes))
    intake_log.mark_applied("register", input_version, latest_batch)
    return cast_decimals_to_double(changes)


def remove_repeated_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated ``ledger`` and the ``removed`` duplicates; return duplicate counts."""
    payments = Tables(spark, data_dir).payments
    output_path = resolve_output_folder(spark, output_dir, "remove_repeated_lines")
    duplicates = write_table(
        repeated_lines.find_duplicate_lines(payments), f"{output_path}/removed"
    )
    deduplicated = write_table(
        repeated_lines.remove_duplicate_lines(payments, duplicates),
        f"{output_path}/ledger",
    )
    return cast_decimals_to_double(
        repeated_lines.build_dedup_audit(deduplicated, duplicates)
    )


def monthly_update_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detect: bool = True,
) -> DataFrame:
    """Merge the latest month's files into the stored ``ledger``; return its classified payments.

    The first update backfills deliveries from earlier months and the second loads the latest
    month, so a failure on the newest files leaves the ledger complete up to that point. Each update
    overwrites ``audit``, ``anomalies`` (no findings unless ``detect`` is set) and ``statistics``.
    Missing rule tables are copied to ``output_dir`` so that reports and detectors can run on it.
    To load files from a directory tree, see ``data_folder.add_to_data_folder``.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "monthly_update_run")
    rule_tables = RuleBook.from_tables(tables).as_files()
    if missing_tables := {
        name: rule_tables[name]
        for name in rule_tables
        if not exists(spark, f"{output_path}/{name}")
    }:
        write_tables(missing_tables, output_path)

    ledger = StoredLedger(tables, output_path)
    inbox = tables.inbox
    if latest_month := inbox.selectExpr(
        "string(trunc(date(max(delivered_at)), 'month'))"
    ).first()[0]:
        backfill_condition = f"delivered_at < TIMESTAMP_NTZ '{latest_month}'"
        ledger.update(inbox.filter(backfill_condition), detect)
        inbox = inbox.filter(f"NOT {backfill_condition}")
    ledger.update(inbox, detect)
    result_columns = (
        "payment_id",
        *STANDARD_COLUMNS,
        "loaded_at",
        "delivery_path AS path",
        "record_no",
    )
    return cast_decimals_to_double(
        ledger.classified().selectExpr(*result_columns, "category")
    )


def carry_reviews_forward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate analyst labels to republished records; write ``carried`` and ``orphaned``.

    ``carried`` has one row per delivered record, keyed by ``path`` and ``record_no``, even if its
    amount was restated. ``orphaned`` labels no longer match a record and need a new review.
    """
    tables = Tables(spark, data_dir)
    inputs = tables.first_load, tables.reviews, tables.inbox, tables.layouts
    label_outcomes = materialise_result(
        spark, lambda: succession.propagate_labels(*inputs)
    )
    output_tables = {
        "carried": label_outcomes.filter("outcome != 'orphaned'"),
        "orphaned": label_outcomes.filter("outcome = 'orphaned'").drop(
            "record_no", "new_amount"
        ),
    }
    write_tables(
        output_tables, resolve_output_folder(spark, output_dir, "carry_reviews_forward")
    )
    return cast_decimals_to_double(label_outcomes)
