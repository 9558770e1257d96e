"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pursewatch.operators import anomalies
from pursewatch.plans import streams
from pursewatch.plans.catalogue import get_jobs, load_sql_definitions
from pursewatch.rules import RuleBook
from pursewatch.session import ROCKSDB_STATE_SETTINGS
from pursewatch.sources.deliveries import (
    WHOLE_FILE_SETTING,
    as_tree,
    stream_delivery_tree,
)
from pursewatch.sources.tables import Tables
from pursewatch.streaming import detectors, ingest
from tests import awkward
from tests.builders import (
    append_rows,
    csv_bytes,
    create_data_dir,
    line,
    assign_payment_ids,
    payment,
    rows,
    run_sql,
    write_files,
)

STREAMING_JOBS = [
    name for name, job in get_jobs().items() if job.__module__ == streams.__name__
]


def remove_last_commit(output_path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_path / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    tables = awkward.tables(seed=5)
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMING_JOBS}

    def run_with_restarts(job_name):
        data_path = job_dirs[job_name] / "data"
        output_path = job_dirs[job_name] / "out"
        data_dir = create_data_dir(
            data_path, **{**tables, "payments": [], "spend_files": []}
        )
        for run_index in range(3):
            for table in ("payments", "spend_files"):
                append_rows(data_path, table, tables[table][run_index::3])
            if run_index:
                remove_last_commit(output_path)
            result_df = get_jobs()[job_name](spark, data_dir, str(output_path))
        return (
            result_df.collect(),
            run_sql(data_dir, load_sql_definitions()[job_name])[1],
        )

    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        yield {name: pool.submit(run_with_restarts, name) for name in STREAMING_JOBS}


def test_late_payment_flags_earlier_payments_as_duplicates(spark, tmp_path):
    data_path = tmp_path / "data"
    data_dir = create_data_dir(
        data_path,
        payments=assign_payment_ids([payment(day=day) for day in (0, 100, 200)]),
    )
    stream_df = Tables(spark, data_dir).payment_stream(files_per_batch=1)
    job = detectors.duplicate_patterns(
        stream_df, str(tmp_path), every="200 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert rows(job.read()) == []
        append_rows(
            tmp_path / "late",
            "payments",
            assign_payment_ids([payment(day=7)], first_id=4),
        )
        next((tmp_path / "late").glob("*/*")).rename(
            data_path / "payments.parquet" / "late.parquet"
        )
        job.query.processAllAvailable()
        job.query.processAllAvailable()
        assert rows(job.read(), "severity", "count") == [("high", 4)]
    finally:
        job.query.stop()


def test_payments_to_other_suppliers_retract_concentration_flags(spark, tmp_path):
    data_path = tmp_path / "data"
    data_dir = create_data_dir(data_path, payments=assign_payment_ids([payment()]))
    assert (
        streams.stream_supplier_concentration(spark, data_dir, str(tmp_path)).count()
        == 2
    )
    append_rows(
        data_path,
        "payments",
        assign_payment_ids([payment(supplier=str(n)) for n in range(9)], first_id=2),
    )
    assert streams.stream_supplier_concentration(
        spark, data_dir, str(tmp_path)
    ).isEmpty()


def test_new_files_are_ingested_once_and_partitioned_by_month(spark, tmp_path):
    landing_dir = tmp_path / "drops" / "HMRC"
    landing_dir.mkdir(parents=True)
    rules = RuleBook.built_in(spark)

    def run_ingest():
        file_stream = stream_delivery_tree(spark, str(landing_dir.parent))
        job = ingest.ingest_files(
            file_stream, rules.layouts, rules.lookup, rules.keywords, str(tmp_path)
        )
        return rows(job.finish(), "source_file", "month")

    assert run_ingest() == []
    (landing_dir / "jan a+b.csv").write_bytes(csv_bytes(line(), line("?")))
    assert run_ingest() == [("jan a+b.csv", "2024-01")]
    (landing_dir / "feb.csv").write_bytes(csv_bytes(line(paid="1/2/2024")))
    (landing_dir / "wrong.csv").write_bytes(b"not the agreed header")
    assert run_ingest() == [("feb.csv", "2024-02"), ("jan a+b.csv", "2024-01")]
    partitions = sorted(path.name for path in (tmp_path / "payments").glob("month=*"))
    assert partitions == ["month=2024-01", "month=2024-02"]
    assert rows(
        spark.read.parquet(str(tmp_path / "audit")), "status", "kept", "dropped"
    ) == [
        ("loaded", 1, 0),
        ("loaded", 1, 1),
        ("missing_headers", 0, 0),
    ]


def test_oversized_file_is_ingested_without_whole_file_read(spark, tmp_path, configure):
    write_files(
        tmp_path, {"drops/HMRC/a.csv": csv_bytes(*(line(str(n)) for n in range(100)))}
    )
    configure(
        {WHOLE_FILE_SETTING: "1000", "spark.sql.sources.binaryFile.maxLength": "1000"}
    )
    rules = RuleBook.built_in(spark)
    file_stream = stream_delivery_tree(spark, str(tmp_path / "drops"))
    job = ingest.ingest_files(
        file_stream, rules.layouts, rules.lookup, rules.keywords, str(tmp_path)
    )
    assert rows(job.finish(), "amount") == [(n,) for n in range(100)]


def test_unreadable_file_is_recorded_in_audit(spark, tmp_path, monkeypatch):
    write_files(
        tmp_path,
        {f"drops/HMRC/{name}.csv": csv_bytes(line()) for name in ("good", "bad")},
    )

    def inject_read_failure(batch_df):
        (tmp_path / "drops" / "HMRC" / "bad.csv").unlink()
        (tmp_path / "drops" / "HMRC" / "bad.csv").mkdir()
        return as_tree(batch_df)

    monkeypatch.setattr(ingest, "as_tree", inject_read_failure)
    rules = RuleBook.built_in(spark)
    ingest.watch_folder(spark, str(tmp_path / "drops"), str(tmp_path), rules).finish()
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert rows(audit_df, "status", "kept") == [("loaded", 1), ("unreadable", 0)]


def test_uses_rocksdb_state_store_in_default_session(spark, tmp_path):
    session = spark.newSession()
    for key in ROCKSDB_STATE_SETTINGS:
        session.conf.unset(key)
    data_dir = create_data_dir(
        tmp_path / "data", payments=assign_payment_ids([payment(), payment()])
    )
    job = detectors.duplicate_patterns(
        Tables(session, data_dir).payment_stream(), str(tmp_path)
    )
    assert job.finish().count() == 1
    (state_operator,) = job.query.recentProgress[0].stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert [session.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS] == [
        None
    ] * len(ROCKSDB_STATE_SETTINGS)


def test_batch_reads_only_changed_departments_and_cleans_up_scratch_dirs(
    spark, tmp_path, monkeypatch
):
    def list_scratch_dirs():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("pursewatch/scratch-*")
        )

    def spy_on_findings(
        supplier_totals, *args, original_fn=anomalies.concentration_findings
    ):
        departments_per_batch.append(
            {row.department for row in supplier_totals.collect()}
        )
        return original_fn(supplier_totals, *args)

    departments_per_batch = []
    initial_scratch_dirs = list_scratch_dirs()
    data_path = tmp_path / "data"
    monkeypatch.setattr(anomalies, "concentration_findings", spy_on_findings)
    data_dir = create_data_dir(
        data_path, payments=assign_payment_ids([payment(), payment(department="DfT")])
    )
    streams.stream_supplier_concentration(spark, data_dir, str(tmp_path))
    append_rows(
        data_path,
        "payments",
        assign_payment_ids([payment(department="DfT")], first_id=3),
    )
    flags_df = streams.stream_supplier_concentration(spark, data_dir, str(tmp_path))
    assert rows(flags_df, "department", "count") == [
        ("DfT", 2),
        ("DfT", 2),
        ("HMRC", 1),
        ("HMRC", 1),
    ]
    assert departments_per_batch == [{"DfT", "HMRC"}, {"DfT"}]
    assert list_scratch_dirs() == initial_scratch_dirs
