"""Jobs for ingesting, validating and repairing the files delivered to the inbox."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.operators import delivery_checks, ingest, repairs
from pursewatch.plans.common import cast_decimals_to_double, resolve_output_folder
from pursewatch.primitives.storage import materialise
from pursewatch.sources.sinks import write_table
from pursewatch.sources.tables import Tables


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered CSV files with their department and whether it is recognised."""
    tables = Tables(spark, data_dir)
    return ingest.discover_files(tables.inbox, tables.layouts)


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required headers missing from each publisher's files."""
    tables = Tables(spark, data_dir)
    return ingest.check_headers(tables.inbox, tables.layouts)


def standardise_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all files into the standard 12-column schema; write ``lines`` and ``audit``."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "standardise_payments")
    parsed_lines = ingest.load_lines(tables.inbox, tables.layouts).drop(
        *ingest.RAW_COLUMNS
    )
    stored_lines = write_table(parsed_lines, f"{output_path}/lines")
    write_table(ingest.audit(stored_lines), f"{output_path}/audit")
    return cast_decimals_to_double(ingest.get_valid_payments(stored_lines))


def load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the loaded and dropped records for every CSV file; write the ``audit`` table."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "load_audit")
    audit = ingest.audit(ingest.load_lines(tables.inbox, tables.layouts))
    return write_table(audit.drop("missing_headers", "spend"), f"{output_path}/audit")


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List records with an unparseable date or amount; write the full records to ``quarantine``."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "quarantine_rejected_lines")
    rejected = ingest.get_rejected_records(
        ingest.load_lines(tables.inbox, tables.layouts)
    )
    return write_table(rejected, f"{output_path}/quarantine").drop("header", "cells")


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns of all files to detect schema drift and encoding errors."""
    tables = Tables(spark, data_dir)
    return delivery_checks.profile_columns(tables.inbox, tables.layouts)


def recover_misencoded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload invalid UTF-8 files as Windows-1252, write ``recovered`` and compare the two loads."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "recover_misencoded_files")
    misencoded_files = delivery_checks.find_misencoded_files(
        tables.inbox, tables.layouts
    )
    cp1252_lines = materialise(
        ingest.load_lines(misencoded_files, tables.layouts, "windows-1252").drop(
            *ingest.RAW_COLUMNS
        )
    )
    write_table(ingest.get_valid_payments(cp1252_lines), f"{output_path}/recovered")
    utf8_lines = ingest.load_lines(misencoded_files, tables.layouts)
    return cast_decimals_to_double(
        delivery_checks.compare_loads(utf8_lines, cp1252_lines)
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files and the payments that would be double-counted without deduplication."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        delivery_checks.repeated_deliveries(tables.inbox, tables.layouts)
    )


def suspected_date_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records parsed into the wrong month because their date was in month-first format."""
    tables = Tables(spark, data_dir)
    lines = materialise(
        ingest.load_lines(tables.inbox, tables.layouts).drop(*ingest.RAW_COLUMNS)
    )
    return cast_decimals_to_double(delivery_checks.find_swapped_dates(lines))


def repair_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reparse rejected records with fallback date and amount formats; write ``repaired`` payments."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "repair_rejected_lines")
    repaired = repairs.repair_rejected_payments(
        ingest.load_lines(tables.inbox, tables.layouts)
    )
    result_columns = (
        "path",
        "record_no",
        "date",
        "amount",
        "date_notation",
        "amount_notation",
    )
    return cast_decimals_to_double(
        write_table(repaired, f"{output_path}/repaired").select(*result_columns)
    )


def suggest_header_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the header that each missing required header was most likely renamed to."""
    tables = Tables(spark, data_dir)
    return repairs.find_renamed_headers(tables.inbox, tables.layouts)
