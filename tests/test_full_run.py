"""End-to-end pipeline tests, from a directory of synthetic CSV files to published results."""

import csv
import json
import re
from pathlib import Path

import pytest

from pursewatch import analysis, cli
from pursewatch.plans import full_run
from pursewatch.plans.catalogue import get_jobs
from pursewatch.rules import RuleBook
from pursewatch.sources.deliveries import WHOLE_FILE_SETTING
from pursewatch.sources.tables import Tables
from tests.builders import (
    csv_bytes,
    create_data_dir,
    deliveries,
    line,
    assign_payment_ids,
    payment,
    rows,
    write_files,
)


def read_published_csv(directory) -> list[dict]:
    return [
        record
        for part_file in directory.glob("*.csv")
        for record in csv.DictReader(part_file.read_text("utf-8").splitlines())
    ]


def test_pipeline_publishes_results_and_overwrites_on_rerun(spark, tmp_path):
    input_dir = tmp_path / "drops"
    output_dir = tmp_path / "out"
    (input_dir / "HMRC").mkdir(parents=True)
    records = [
        line("£12,200,000,000", text="Cloud hosting"),
        line("5"),
        line("5"),
        line("?"),
    ]
    (input_dir / "HMRC" / "jan.csv").write_bytes(csv_bytes(*records))
    (input_dir / "HMRC" / "empty.csv").touch()
    assert cli.main(["analyse", str(input_dir), str(output_dir)]) == 0
    (output_dir / "anomalies" / "part-left-by-a-stopped-run.csv").write_text(
        "anomaly_type\nstale\n"
    )
    summary_df = analysis.analyse_folder(spark, str(input_dir), str(output_dir))

    assert rows(summary_df) == [(3, 12_200_000_010, 2, 4, 2, 0, 1)]
    payments = read_published_csv(output_dir / "classified_payments")
    assert sorted((record["amount"], record["category"]) for record in payments) == [
        ("12200000000.00", "IT"),
        ("5.00", "Uncategorised"),
        ("5.00", "Uncategorised"),
    ]
    assert len(read_published_csv(output_dir / "anomalies")) == 4
    (statistics,) = (
        json.loads(file.read_bytes()) for file in output_dir.glob("statistics/*.json")
    )
    assert statistics["overview"]["total_transactions"] == 3
    assert statistics["anomalies"]["total"] == 4
    (briefing,) = output_dir.glob("briefing/*.txt")
    assert "£12,200,000,010" in briefing.read_text("utf-8")
    audit_df = spark.read.parquet(str(output_dir / "audit"))
    assert rows(audit_df, "status", "kept", "dropped") == [
        ("empty", 0, 0),
        ("loaded", 3, 1),
    ]


@pytest.mark.parametrize(
    "flaw, reason",
    [
        (
            {"expense_type_rules": [("HMRC", "Desks", "Furniture")]},
            "Furniture has no keyword",
        ),
        ({"payment_thresholds": []}, "HMRC has a layout but no threshold"),
        (
            {"spend_files": deliveries({"HMRC/a.csv": csv_bytes(line("?"))})},
            "No payment",
        ),
    ],
)
def test_failed_validation_logs_reason_and_writes_no_output(
    spark, tmp_path, caplog, flaw, reason
):
    tables = {"spend_files": deliveries({"HMRC/a.csv": csv_bytes(line())}), **flaw}
    data_dir = create_data_dir(tmp_path / "data", **tables)
    assert full_run.spending_analysis_run(
        spark, data_dir, str(tmp_path / "out")
    ).isEmpty()
    assert reason in caplog.text
    assert not (tmp_path / "out").exists()


def test_rules_are_validated_before_file_discovery(spark, tmp_path):
    rules_dir = create_data_dir(tmp_path, payment_thresholds=[])
    missing_dir = str(tmp_path / "missing")
    output_dir = str(tmp_path / "out")
    with pytest.raises(analysis.RunFailed, match="threshold"):
        analysis.analyse_folder(
            spark,
            missing_dir,
            output_dir,
            RuleBook.from_tables(Tables(spark, rules_dir)),
        )
    assert cli.main(["analyse", missing_dir, output_dir, "--rules", rules_dir]) == 1


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert [entry.split()[0] for entry in capsys.readouterr().out.splitlines()] == list(
        get_jobs()
    )
    data_dir = create_data_dir(
        tmp_path / "data", payments=assign_payment_ids([payment(), payment()])
    )
    assert cli.main(["run", "remove_repeated_lines", data_dir, str(tmp_path)]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [(1, 2, 100)]
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == 1


def test_import_creates_data_dir_readable_by_jobs(spark, tmp_path):
    files = {
        "drops/HMRC/jan.csv": csv_bytes(
            line("5", text="Cloud hosting"), line("?"), line("7")
        ),
        "drops/HMRC/wrong.csv": b"not the agreed header",
    }
    write_files(tmp_path, files)
    data_dir = str(tmp_path / "tables [new]")
    assert cli.main(["import", str(tmp_path / "drops"), data_dir]) == 0
    assert rows(get_jobs()["classify_payments"](spark, data_dir)) == [
        (1, "IT", 1),
        (3, "Uncategorised", 3),
    ]
    audit_df = get_jobs()["load_audit"](spark, data_dir)
    assert rows(audit_df, "status", "kept") == [("loaded", 2), ("missing_headers", 0)]
    assert rows(get_jobs()["stream_category_spend"](spark, data_dir), "spend") == [
        (5,),
        (7,),
    ]
    assert cli.main(["import", str(tmp_path / "drops"), data_dir]) == 1


def test_incremental_load_updates_reports(spark, tmp_path):
    input_dir = tmp_path / "drops"
    data_dir = str(tmp_path / "tables")
    write_files(
        input_dir,
        {"HMRC/jan.csv": csv_bytes(line("5")), "HMRC/feb.csv": csv_bytes(line("6"))},
    )
    assert cli.main(["import", str(input_dir), data_dir]) == 0
    (january_payment,) = Tables(spark, data_dir).payments.filter("amount = 5").collect()
    incremental_files = {
        "HMRC/feb.csv": csv_bytes(line("60")),
        "HMRC/mar.csv": csv_bytes(line(text="Cloud")),
    }
    write_files(input_dir, incremental_files)
    for _ in range(2):
        assert cli.main(["add", str(input_dir), data_dir]) == 0
    spend = rows(get_jobs()["category_spend"](spark, data_dir), "category", "spend")
    assert spend == [("IT", 100), ("Uncategorised", 65)]
    assert january_payment in Tables(spark, data_dir).payments.collect()
    assert Tables(spark, data_dir).inbox.count() == 4


def test_inbox_jobs_include_imported_large_files(spark, tmp_path, configure):
    content = csv_bytes(*[line()] * 99, line("£5"), encoding="cp1252")
    write_files(tmp_path, {"drops/HMRC/a.csv": content, "drops/HMRC/b.csv": content})
    configure(
        {
            WHOLE_FILE_SETTING: "1000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "30",
        }
    )
    data_dir = str(tmp_path / "tables")
    assert cli.main(["import", str(tmp_path / "drops"), data_dir]) == 0

    def run_job(job_name, *columns):
        return rows(get_jobs()[job_name](spark, data_dir), *columns)

    assert run_job("discover_files", "size_bytes") == [(len(content),)] * 2
    assert run_job("load_audit", "status", "kept", "dropped") == [("loaded", 99, 1)] * 2
    assert run_job("quarantine_rejected_lines", "record_no") == [(100,)] * 2
    assert (
        run_job("recover_misencoded_files", "kept_before", "kept_after")
        == [(99, 100)] * 2
    )
    assert run_job("repeated_deliveries", "department") == [("HMRC",)]


def test_truncated_rule_errors_report_omitted_count(spark, tmp_path):
    lookup_rows = [("HMRC", str(i), f"Kind {i}") for i in range(23)]
    rules = RuleBook.from_tables(
        Tables(spark, create_data_dir(tmp_path, expense_type_rules=lookup_rows))
    )
    with pytest.raises(analysis.RunFailed, match="There are 3 more problems"):
        analysis.analyse_folder(spark, str(tmp_path), str(tmp_path / "out"), rules)


def test_watch_ingests_hidden_and_empty_files_once(spark, tmp_path):
    write_files(
        tmp_path,
        {"drops/HMRC/_jan.csv": csv_bytes(line()), "drops/HMRC/empty.csv": b""},
    )
    for _ in range(2):
        assert cli.main(["watch", str(tmp_path / "drops"), str(tmp_path / "out")]) == 0
    audit_df = spark.read.parquet(str(tmp_path / "out" / "audit"))
    assert rows(audit_df, "status", "kept") == [("empty", 0), ("loaded", 1)]


def test_watch_ingests_only_new_files(spark, tmp_path):
    for file_name in ("jan.csv", "feb.csv"):
        write_files(tmp_path, {f"drops/HMRC/{file_name}": csv_bytes(line())})
        assert cli.main(["watch", str(tmp_path / "drops"), str(tmp_path / "out")]) == 0
    payments = spark.read.parquet(str(tmp_path / "out" / "payments"))
    assert rows(payments, "batch", "source_file") == [(0, "jan.csv"), (1, "feb.csv")]


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(get_jobs())
