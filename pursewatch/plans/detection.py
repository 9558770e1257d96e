"""Jobs for detecting payment and supplier anomalies and summarising the findings."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators import (
    anomalies,
    audit_work,
    findings,
    repeats,
    suppliers,
    thresholds,
    warning_signs,
)
from pursewatch.plans.common import (
    cast_decimals_to_double,
    classified_payments,
    detect_ledger_anomalies,
    resolve_output_folder,
)
from pursewatch.primitives.storage import materialise, materialise_result
from pursewatch.schemas import ANOMALY_COLUMNS
from pursewatch.sources.sinks import write_csv, write_partitioned_csv, write_table
from pursewatch.sources.tables import Tables


def detect_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the three standard detectors and write ``anomalies`` as CSV with a header."""
    output_path = resolve_output_folder(spark, output_dir, "detect_anomalies")
    detected_anomalies = materialise(detect_ledger_anomalies(Tables(spark, data_dir)))
    write_csv(detected_anomalies, f"{output_path}/anomalies")
    return cast_decimals_to_double(detected_anomalies)


def high_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each payment above its department's threshold."""
    tables = Tables(spark, data_dir)
    flagged_payments = anomalies.high_payments(tables.payments, tables.thresholds)
    return cast_decimals_to_double(
        flagged_payments.selectExpr("payment_id", *ANOMALY_COLUMNS)
    )


def duplicate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts that a department paid the same supplier twice within seven days."""
    return cast_decimals_to_double(
        anomalies.duplicate_patterns(Tables(spark, data_dir).payments)
    )


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suppliers with over 15% of a department's spend or over 10% of its payments."""
    return cast_decimals_to_double(
        anomalies.detect_supplier_concentration(Tables(spark, data_dir).payments)
    )


def calibrate_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare thresholds with current 95th percentiles; write refreshed ``payment_thresholds``."""
    tables = Tables(spark, data_dir)
    output_tables = Tables(
        spark, resolve_output_folder(spark, output_dir, "calibrate_thresholds")
    )
    calibration = materialise(thresholds.calibrate(tables.payments, tables.thresholds))
    refreshed_thresholds = thresholds.refresh_stale_thresholds(
        tables.thresholds, calibration
    )
    write_table(refreshed_thresholds, output_tables.path("payment_thresholds"))
    return cast_decimals_to_double(calibration.drop("last_date"))


def trailing_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month against a threshold calibrated on the preceding eight months."""
    return cast_decimals_to_double(
        thresholds.backtest_trailing_thresholds(Tables(spark, data_dir).payments)
    )


def supplier_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that are far above the typical amount for their supplier."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        thresholds.find_supplier_outliers(tables.payments, tables.thresholds)
    )


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are each within the threshold but together exceed it within a week."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        repeats.split_payments(tables.payments, tables.thresholds)
    )


def duplicate_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate payments into bursts and compute the potential overpayment for each."""
    return cast_decimals_to_double(
        repeats.find_duplicate_bursts(Tables(spark, data_dir).payments)
    )


def cross_department_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that may have been paid by two departments."""
    return cast_decimals_to_double(
        repeats.cross_department_duplicates(Tables(spark, data_dir).payments)
    )


def near_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amount is within 1% of a recent payment of the same type."""
    return cast_decimals_to_double(
        repeats.find_near_duplicates(Tables(spark, data_dir).payments)
    )


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify legitimate weekly and monthly recurring payments."""
    return cast_decimals_to_double(
        repeats.recurring_payments(Tables(spark, data_dir).payments)
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the payment it most likely reverses."""
    return cast_decimals_to_double(
        repeats.match_refunds(Tables(spark, data_dir).payments)
    )


def unrecovered_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate payments not offset by refunds, with the outstanding amount."""
    return cast_decimals_to_double(
        warning_signs.find_unrecovered_duplicates(Tables(spark, data_dir).payments)
    )


def unfamiliar_supplier_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily totals above the threshold paid to a department's new or dormant suppliers."""
    tables = Tables(spark, data_dir)
    supplier_groups = suppliers.resolve_groups(tables.payments)
    return cast_decimals_to_double(
        warning_signs.find_new_or_dormant_suppliers(
            tables.payments, tables.thresholds, supplier_groups
        )
    )


def threshold_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a department's payments cluster just under its high-payment threshold."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        warning_signs.detect_threshold_bunching(tables.payments, tables.thresholds)
    )


def anomaly_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings in total and by type, severity and department."""
    return findings.count_findings_by_dimension(
        detect_ledger_anomalies(Tables(spark, data_dir))
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five findings with the largest amounts."""
    return cast_decimals_to_double(
        findings.top_anomalies(detect_ledger_anomalies(Tables(spark, data_dir)))
    )


def supplier_risk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all flagged suppliers for review by procurement staff."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        findings.build_risk_register(tables.payments, detect_ledger_anomalies(tables))
    )


def flagged_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum flagged spend by department and category, counting each payment once."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        findings.summarise_flagged_spend(classified_payments(tables), tables.thresholds)
    )


def finding_evidence_packs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each finding's source records; write them as CSV ``packs`` partitioned by department."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "finding_evidence_packs")
    inputs = tables.payments, tables.thresholds
    evidence = materialise_result(spark, lambda: audit_work.build_evidence(*inputs))
    write_partitioned_csv(
        evidence,
        f"{output_path}/packs",
        "department",
        ["anomaly_type", "case_id", "line_no"],
    )
    return cast_decimals_to_double(evidence)


def draw_audit_sample(
    spark: SparkSession,
    data_dir: str,
    draws: int = audit_work.DEFAULT_SAMPLE_SIZE,
    start: float = audit_work.DEFAULT_START_FRACTION,
) -> DataFrame:
    """Sample each department's payments for audit, with probability proportional to amount."""
    payments = Tables(spark, data_dir).payments
    return cast_decimals_to_double(
        audit_work.monetary_unit_sample(payments, draws, start)
    )
