"""Job that runs the end-to-end batch pipeline on a directory of tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pursewatch import analysis
from pursewatch.learning.language_model import get_configured_model
from pursewatch.plans.common import cast_decimals_to_double, resolve_output_folder
from pursewatch.rules import RuleBook
from pursewatch.sources.tables import Tables, create_literal_table

log = logging.getLogger(__name__)


def spending_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the inbox and publish results; return one summary row, or no rows if the run fails."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "spending_analysis_run")
    rules = RuleBook.from_tables(tables)
    options = analysis.RunOptions(model=get_configured_model(spark))
    try:
        summary = analysis.analyse_inbox(tables.inbox, rules, output_path, options)
    except analysis.RunFailed as exc:
        log.error("The run failed: %s", exc)
        summary = create_literal_table(spark, [], analysis.RUN_SUMMARY_SCHEMA)
    return cast_decimals_to_double(summary)
