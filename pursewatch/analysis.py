"""End-to-end batch pipeline, from publishers' CSV files to a directory of published results."""

import logging
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pursewatch.learning.language_model import LanguageModel
from pursewatch.learning.policy_briefing import write_briefings
from pursewatch.operators import ingest, quality, statistics
from pursewatch.operators.anomalies import DEFAULT_LIMITS, AnomalyLimits
from pursewatch.operators.categories import classify
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import with_scalars
from pursewatch.primitives.storage import materialise, run_concurrently
from pursewatch.rules import RuleBook
from pursewatch.sources.deliveries import read_delivery_tree
from pursewatch.sources.sinks import (
    write_csv,
    write_json,
    write_table,
    write_tables,
    write_text,
)

log = logging.getLogger(__name__)

RUN_SUMMARY_SCHEMA = """transactions bigint, total_spend decimal(38,2), uncategorised bigint,
                 anomalies bigint, high_severity bigint, issues bigint, warnings bigint"""

_MAX_PROBLEMS_SHOWN = 20


class RunFailed(RuntimeError):
    """Raised when a run cannot start. No output has been written."""


@dataclass(frozen=True)
class RunOptions:
    """Options for a batch run. Without a ``model``, the briefing is generated from a template."""

    encoding: str = "utf-8"
    use_lookup: bool = True
    whole_words: bool = False
    limits: AnomalyLimits = DEFAULT_LIMITS
    model: LanguageModel | None = None


DEFAULT_OPTIONS = RunOptions()


def analyse_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: RuleBook | None = None,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Analyse a tree of ``<department>/<name>.csv`` files, using the built-in rules by default."""
    rules = rules or RuleBook.built_in(spark)
    _validate_rules(rules)
    tree = read_delivery_tree(spark, input_dir)
    return _run_analysis(tree.inbox, tree.paths, rules, output_dir, options)


def analyse_inbox(
    inbox: DataFrame,
    rules: RuleBook,
    output_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load, validate, classify, flag and summarise an inbox, returning a one-row run summary.

    Writes ``classified_payments`` and ``anomalies`` (CSV), ``statistics`` (JSON), ``audit`` and
    ``quality`` (Parquet) and finally ``briefing`` (text) to ``output_dir``, overwriting any
    complete or partial earlier output. Bad files and data quality findings never fail the run.
    Raises ``RunFailed`` if the rules are inconsistent or no payments can be loaded.
    """
    _validate_rules(rules)
    return _run_analysis(
        inbox,
        inbox.filter("records_before = 0").select("path"),
        rules,
        output_dir,
        options,
    )


def _validate_rules(rules: RuleBook) -> None:
    problems = rules.problems()
    messages = [
        row.problem for row in problems.orderBy("problem").take(_MAX_PROBLEMS_SHOWN)
    ]
    if len(messages) == _MAX_PROBLEMS_SHOWN and (
        num_omitted := problems.count() - _MAX_PROBLEMS_SHOWN
    ):
        messages.append(f"There are {num_omitted} more problems.")
    if messages:
        raise RunFailed(" ".join(messages))


def _run_analysis(
    inbox: DataFrame,
    file_paths: DataFrame,
    rules: RuleBook,
    output_dir: str,
    options: RunOptions,
) -> DataFrame:
    parsed = ingest.load_lines(inbox, rules.layouts, options.encoding).drop(
        *ingest.RAW_COLUMNS
    )
    lookup = rules.lookup if options.use_lookup else None
    lines = materialise(classify(parsed, lookup, rules.keywords, options.whole_words))
    payments = ingest.get_valid_payments(lines, "category")
    audit = ingest.build_full_audit(lines, file_paths)
    if payments.isEmpty():
        _log_audit(audit)
        raise RunFailed("No payment could be loaded.")

    spark = inbox.sparkSession
    (aggregates, anomalies), *_ = run_concurrently(
        spark,
        lambda: statistics.compute_aggregates_and_anomalies(
            payments, rules.thresholds, options.limits, **quality.QUALITY_COUNTS
        ),
        lambda: write_csv(payments, f"{output_dir}/classified_payments"),
        lambda: _log_audit(write_table(audit, f"{output_dir}/audit")),
    )
    stats_document, quality_report, _ = run_concurrently(
        spark,
        lambda: write_json(
            statistics.build_document(payments, anomalies, digest=aggregates),
            f"{output_dir}/statistics",
        ),
        lambda: write_tables(
            vars(quality.validate(payments, aggregates)), f"{output_dir}/quality"
        ),
        lambda: write_csv(anomalies, f"{output_dir}/anomalies"),
    )
    try:
        write_text(
            write_briefings(stats_document, options.model), f"{output_dir}/briefing"
        )
    except PySparkException:
        log.exception(
            "The briefing could not be written; all other outputs are complete."
        )
    return _build_run_summary(stats_document, quality_report["findings"])


def _log_audit(audit: DataFrame) -> None:
    status_counts = aggregate(
        audit,
        ["status"],
        files="count(*)",
        kept="sum(kept)",
        dropped="sum(dropped)",
        example="min(path)",
    )
    for (
        status,
        num_files,
        num_kept,
        num_dropped,
        example_path,
    ) in status_counts.collect():
        if status == "loaded":
            log.info(
                "Loaded %d files: %d lines kept and %d dropped.",
                num_files,
                num_kept,
                num_dropped,
            )
        else:
            log.warning(
                "Skipped %d files as %s, such as %s", num_files, status, example_path
            )


def _build_run_summary(stats_document: DataFrame, findings: DataFrame) -> DataFrame:
    finding_counts = aggregate(
        findings,
        [],
        issues="count_if(level = 'issue')",
        warnings="count_if(level = 'warning')",
    )
    metrics = stats_document.selectExpr(
        "overview.total_transactions AS transactions",
        "overview.total_spend_gbp AS total_spend",
        "classification.uncategorised_transactions AS uncategorised",
        "anomalies.total AS anomalies",
        "anomalies.high_severity",
    )
    return with_scalars(metrics, finding_counts)
