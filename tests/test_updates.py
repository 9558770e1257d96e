"""Tests that monthly updates load new data into the ledger and republish downstream outputs."""

import json
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from pursewatch import cli, schemas
from pursewatch.operators import republication
from pursewatch.plans.catalogue import get_jobs
from pursewatch.plans.maintenance import monthly_update_run
from pursewatch.sources.deliveries import read_delivery_tree
from pursewatch.sources.sinks import read_csv
from pursewatch.sources.tables import Tables
from tests.builders import (
    HEADER,
    NOON,
    csv_bytes,
    create_data_dir,
    line,
    assign_payment_ids,
    payment,
    rows,
    write_files,
)

END_OF_JUNE = datetime(2025, 6, 30, 23, 59, 59, 999_999)
JULY = datetime(2025, 7, 1)
LEDGER = assign_payment_ids(
    [payment(1, supplier=None, month="odd"), payment(2, source_file="a.csv")]
)
FILES = [
    ("6/HMRC/a.csv", END_OF_JUNE, csv_bytes(line("20"))),
    ("6/HMRC/b.csv", END_OF_JUNE, csv_bytes(line("?"), line("3", text="cloud"))),
    ("7/HMRC/a.csv", JULY, csv_bytes(line("2000"))),
    ("7/HMRC/b.csv", JULY, csv_bytes(header=HEADER[1:])),
]


def read_statistics(output_path) -> dict:
    (part_file,) = (
        path for path in output_path.glob("statistics/*.json") if path.stat().st_size
    )
    return json.loads(part_file.read_text())


def test_failed_update_preserves_previous_ledger_and_completes_on_rerun(
    spark, tmp_path, monkeypatch
):
    output_path = tmp_path / "out"
    job_dirs = create_data_dir(
        tmp_path / "data", payments=LEDGER, spend_files=FILES
    ), str(output_path)
    original_merge = republication.merge_changes
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        failing_predicate = "assert_true(withdrawn, 'power cut') IS NULL"
        patch.setattr(
            republication,
            "merge_changes",
            lambda *args: original_merge(*args).filter(failing_predicate),
        )
        monthly_update_run(spark, *job_dirs)
    june_ids = dict(
        rows(Tables(spark, str(output_path)).payments, "amount", "payment_id")
    )
    assert list(june_ids) == [1, 3, 20]
    assert read_statistics(output_path)["overview"]["total_spend_gbp"] == 24

    ledger_df = monthly_update_run(spark, *job_dirs)
    columns = (
        "amount",
        "supplier",
        "month",
        "loaded_at",
        "path",
        "record_no",
        "category",
    )
    assert rows(ledger_df, *columns) == [
        (1, None, "odd", NOON, None, None, "Uncategorised"),
        (3, "ALPHA", "2024-01", END_OF_JUNE, "6/HMRC/b.csv", 2, "IT"),
        (2000, "ALPHA", "2024-01", JULY, "7/HMRC/a.csv", 1, "Uncategorised"),
    ]
    july_ids = dict(rows(ledger_df, "amount", "payment_id"))
    assert (july_ids[1], july_ids[3]) == (1, june_ids[3]) and july_ids[2000] not in {
        2,
        *june_ids.values(),
    }
    assert rows(spark.read.parquet(str(output_path / "audit"))) == [
        ("6/HMRC/a.csv", "HMRC", "loaded", "", 1, 0),
        ("6/HMRC/b.csv", "HMRC", "loaded", "", 1, 1),
        ("7/HMRC/a.csv", "HMRC", "loaded", "", 1, 0),
        ("7/HMRC/b.csv", "HMRC", "missing_headers", HEADER[0], 0, 0),
    ]
    anomalies_df = read_csv(
        spark, str(output_path / "anomalies"), schemas.ANOMALIES_SCHEMA
    )
    assert (
        read_statistics(output_path)["anomalies"]["total"] == anomalies_df.count() == 4
    )
    assert rows(get_jobs()["high_payments"](spark, str(output_path)), "payment_id") == [
        (july_ids[2000],)
    ]
    assert rows(get_jobs()["category_spend"](spark, str(output_path)), "spend") == [
        (3,),
        (2001,),
    ]


def test_add_command_updates_single_file_tables_with_detection_disabled(
    spark, tmp_path
):
    data_path = tmp_path / "data"
    data_path.mkdir()
    create_data_dir(tmp_path / "parts", payments=LEDGER, spend_files=FILES[:1])
    for table_path in (tmp_path / "parts").iterdir():
        pq.write_table(pq.read_table(table_path), data_path / table_path.name)
    files = {
        "HMRC/_new.csv": csv_bytes(line("5000")),
        "HMRC/damaged.csv": csv_bytes(line()),
    }
    # Use an invalid checksum to force a read failure.
    files["HMRC/.damaged.csv.crc"] = b"crc\0\0\0\2\0" + bytes(4)
    write_files(tmp_path / "drops", files)
    assert (
        cli.main(["add", str(tmp_path / "drops"), str(data_path), "--no-detection"])
        == 0
    )
    assert rows(Tables(spark, str(data_path)).payments, "amount") == [
        (1,),
        (20,),
        (5000,),
    ]
    audit_df = spark.read.parquet(str(data_path / "audit"))
    assert rows(audit_df, "status", "kept") == [
        ("loaded", 1),
        ("loaded", 1),
        ("unreadable", 0),
    ]
    assert read_statistics(data_path)["anomalies"] == {"total": 0}
    assert read_csv(
        spark, str(data_path / "anomalies"), schemas.ANOMALIES_SCHEMA
    ).isEmpty()
    get_jobs()["stream_ingest_files"](spark, str(data_path), str(tmp_path / "streamed"))
    streamed_df = spark.read.parquet(str(tmp_path / "streamed" / "payments"))
    assert rows(streamed_df, "amount") == [(20,), (5000,)]


def test_incremental_read_excludes_known_files_and_prunes_older_ones(spark, tmp_path):
    def write_delivery(name, mtime):
        write_files(tmp_path, {f"HMRC/{name}": csv_bytes(line())})
        os.utime(tmp_path / "HMRC" / name, (mtime, mtime))

    def get_file_names(paths):
        return sorted(path.rpartition("/")[2] for path in paths)

    for name, mtime in {
        "old.csv": 1000,
        "recent.csv": 5000,
        "saved_again.csv": 1000,
    }.items():
        write_delivery(name, mtime)
    known_paths = read_delivery_tree(spark, str(tmp_path)).paths
    assert read_delivery_tree(spark, str(tmp_path), known_paths).inbox.isEmpty()
    write_delivery("new.csv", 3000)
    write_delivery("saved_again.csv", 4000)
    inbox_df = read_delivery_tree(spark, str(tmp_path), known_paths).inbox
    assert get_file_names(row.path for row in inbox_df.collect()) == [
        "new.csv",
        "saved_again.csv",
    ]
    assert {"new.csv", "old.csv"} & set(get_file_names(inbox_df.inputFiles())) == {
        "new.csv"
    }


def test_empty_inputs_produce_empty_ledger(spark, tmp_path):
    assert monthly_update_run(spark, create_data_dir(tmp_path)).isEmpty()
