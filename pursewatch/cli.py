"""Command line: analyse, watch, import or add CSV files, or run one job on a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pursewatch import analysis
from pursewatch.data_folder import add_to_data_folder, create_data_folder
from pursewatch.learning.language_model import get_configured_model
from pursewatch.plans.catalogue import get_jobs
from pursewatch.rules import RuleBook
from pursewatch.session import build_session
from pursewatch.sources.sinks import write_table
from pursewatch.sources.tables import Tables
from pursewatch.streaming.ingest import watch_folder

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (analysis.RunFailed, FileExistsError) as error:
        log.error("The run failed: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pursewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    analyse_parser = subparsers.add_parser(
        "analyse", help="take CSV files through to published results"
    )
    _add_input_arguments(analyse_parser)
    analyse_parser.add_argument(
        "--encoding", default="utf-8", choices=("utf-8", "windows-1252")
    )
    analyse_parser.add_argument(
        "--no-lookup", action="store_true", help="classify by keywords alone"
    )
    analyse_parser.add_argument(
        "--whole-words", action="store_true", help="match keywords as whole words"
    )
    analyse_parser.set_defaults(command=_analyse)

    watch_parser = subparsers.add_parser(
        "watch", help="load and classify the files not loaded before"
    )
    _add_input_arguments(watch_parser)
    watch_parser.add_argument(
        "--every", help="keep looking at this interval, such as '5 minutes'"
    )
    watch_parser.add_argument(
        "--files-per-batch", type=int, help="most files to load in one step"
    )
    watch_parser.set_defaults(command=_watch)

    import_parser = subparsers.add_parser(
        "import", help="turn CSV files into a new folder of tables"
    )
    _add_input_arguments(import_parser)
    import_parser.set_defaults(command=_import_files)

    add_parser = subparsers.add_parser(
        "add", help="merge new CSV files into a folder of tables"
    )
    add_parser.add_argument("input_dir", help="tree of <department>/<name>.csv files")
    add_parser.add_argument(
        "data_dir", help="folder of <table>.parquet, such as 'import' makes"
    )
    add_parser.add_argument(
        "--no-detection", action="store_true", help="do not look for anomalies"
    )
    add_parser.set_defaults(command=_add_files)

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    run_parser.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name from the 'jobs' command"
    )
    run_parser.add_argument("data_dir", help="folder of <table>.parquet")
    run_parser.add_argument(
        "output_dir", help="folder for the job's result and whatever else it stores"
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input_dir", help="tree of <department>/<name>.csv files")
    parser.add_argument("output_dir", help="folder for the results")
    parser.add_argument(
        "--rules", help="folder of rule tables to use instead of the built-in set"
    )


def _load_rule_book(spark: SparkSession, rules_dir: str | None) -> RuleBook:
    return (
        RuleBook.from_tables(Tables(spark, rules_dir))
        if rules_dir
        else RuleBook.built_in(spark)
    )


def _analyse(arguments: argparse.Namespace) -> None:
    spark = build_session()
    rules = _load_rule_book(spark, arguments.rules)
    options = analysis.RunOptions(
        encoding=arguments.encoding,
        use_lookup=not arguments.no_lookup,
        whole_words=arguments.whole_words,
        model=get_configured_model(spark),
    )
    summary = analysis.analyse_folder(
        spark, arguments.input_dir, arguments.output_dir, rules, options
    )
    summary.show(vertical=True, truncate=False)


def _watch(arguments: argparse.Namespace) -> None:
    spark = build_session()
    rules = _load_rule_book(spark, arguments.rules)
    dirs = arguments.input_dir, arguments.output_dir
    job = watch_folder(spark, *dirs, rules, arguments.every, arguments.files_per_batch)
    log.info("%d payments are stored.", job.finish().count())


def _import_files(arguments: argparse.Namespace) -> None:
    spark = build_session()
    rules = _load_rule_book(spark, arguments.rules)
    tables = create_data_folder(spark, arguments.input_dir, arguments.output_dir, rules)
    log.info("The ledger holds %d payments.", tables.payments.count())


def _add_files(arguments: argparse.Namespace) -> None:
    dirs = arguments.input_dir, arguments.data_dir
    tables = add_to_data_folder(
        build_session(), *dirs, detect=not arguments.no_detection
    )
    log.info("The ledger holds %d payments.", tables.payments.count())


def _run_job(arguments: argparse.Namespace) -> None:
    job = get_jobs()[arguments.job]
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    dirs = (
        (arguments.data_dir, arguments.output_dir)
        if takes_output_dir
        else (arguments.data_dir,)
    )
    write_table(job(build_session(), *dirs), f"{arguments.output_dir}/result").show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name:<33}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
