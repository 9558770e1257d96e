"""Tests that stored tables stay correct across job reruns and incremental loads."""

from datetime import timedelta

import pytest

from pursewatch import schemas
from pursewatch.operators import refresh, repeated_lines, republication
from pursewatch.operators.intake import ID_RANGE_SIZE, IntakeLog
from pursewatch.plans import classification, maintenance
from pursewatch.plans.catalogue import get_jobs
from pursewatch.primitives.storage import materialise
from pursewatch.sources.keyed_table import KeyedTable
from pursewatch.sources.tables import Tables
from tests import awkward
from tests.builders import (
    NOON,
    RULE_TABLES,
    append_rows,
    csv_bytes,
    create_data_dir,
    deliveries,
    line,
    assign_payment_ids,
    payment,
    rows,
)

LEDGER = [
    payment(5000, source_file="restated.csv"),
    payment(20, 40, source_file="emptied.csv", description="legal"),
    payment(30, source_file="restated.csv", department="DfT"),
]
FILES = {
    "1/HMRC/restated.csv": csv_bytes(line("1")),
    "2/HMRC/restated.csv": csv_bytes(line("2"), line("2"), line("?")),
    "3/HMRC/restated.csv": b"not the agreed header",
    "3/HMRC/emptied.csv": csv_bytes(),
    "3/HMRC/new.csv": csv_bytes(line("3", text="cloud")),
}
LATER_FILE = ("4/HMRC/restated.csv", NOON + timedelta(days=30), csv_bytes(line("5000")))


@pytest.fixture
def data(spark, tmp_path):
    create_data_dir(
        tmp_path / "data",
        payments=assign_payment_ids(LEDGER),
        spend_files=deliveries(FILES),
    )
    return tmp_path / "data"


def test_republished_file_replaces_its_rows_idempotently(spark, data, tmp_path):
    ledger_table = KeyedTable(
        spark, str(tmp_path / "ledger"), schemas.PAYMENTS_SCHEMA, ["payment_id"]
    )
    summary = rows(maintenance.merge_republished_files(spark, str(data), str(tmp_path)))
    assert summary == [
        ("DfT", "restated.csv", "kept", 1, 1, 30),
        ("HMRC", "emptied.csv", "replaced", 1, 0, 0),
        ("HMRC", "new.csv", "added", 0, 1, 3),
        ("HMRC", "restated.csv", "replaced", 1, 2, 4),
    ]
    assert rows(ledger_table.read(), "payment_id", "amount") == [
        (3, 30),
        (ID_RANGE_SIZE + 2, 2),
        (ID_RANGE_SIZE + 3, 2),
        (ID_RANGE_SIZE + 5, 3),
    ]
    first_run = rows(ledger_table.read())
    assert (
        rows(maintenance.merge_republished_files(spark, str(data), str(tmp_path)))
        == summary
    )
    assert rows(ledger_table.read()) == first_run


def test_incremental_merge_writes_only_changed_rows(spark, data, tmp_path):
    ledger_table = KeyedTable(
        spark, str(tmp_path / "ledger"), schemas.PAYMENTS_SCHEMA, ["payment_id"]
    )

    def merge_and_get_amounts():
        maintenance.merge_republished_files(spark, str(data), str(tmp_path))
        return [amount for (amount,) in rows(ledger_table.read(), "amount")]

    assert merge_and_get_amounts() == [2, 2, 3, 30]
    append_rows(data, "spend_files", [LATER_FILE])
    assert merge_and_get_amounts() == [3, 30, 5000]
    changes = spark.read.parquet(str(tmp_path / "ledger" / "*-changes"))
    assert rows(changes, "amount", "_deleted") == [(2, True), (2, True), (5000, False)]
    append_rows(
        data, "payments", assign_payment_ids([payment(1, department="DfT")], first_id=4)
    )
    assert merge_and_get_amounts() == [1, 3, 30, 5000]


def test_merging_same_or_older_deliveries_is_noop(spark, data, tmp_path):
    tables = Tables(spark, str(data))
    log = IntakeLog(spark, str(tmp_path / "intake"))

    def ingest_and_merge(ledger, files):
        log.take_in(files, tables.layouts, tables.payments)
        return materialise(republication.merge(ledger, log.deliveries()))

    merged_ledger = ingest_and_merge(
        tables.payments, tables.inbox.filter("path NOT LIKE '1/%'")
    )
    assert rows(
        ingest_and_merge(merged_ledger, tables.inbox.filter("path LIKE '1/%'"))
    ) == rows(merged_ledger)
    assert rows(ingest_and_merge(merged_ledger, tables.inbox)) == rows(merged_ledger)


def test_payment_ids_are_stable_when_ledger_and_inbox_grow(spark, data, tmp_path):
    ledger_table = KeyedTable(
        spark, str(tmp_path / "ledger"), schemas.PAYMENTS_SCHEMA, ["payment_id"]
    )

    def merge_and_get_amounts_by_id():
        maintenance.merge_republished_files(spark, str(data), str(tmp_path))
        return dict(rows(ledger_table.read(), "payment_id", "amount"))

    first_run = merge_and_get_amounts_by_id()
    append_rows(
        data, "payments", assign_payment_ids([payment(1, department="DfT")], first_id=4)
    )
    append_rows(data, "spend_files", [("0/HMRC/early.csv", NOON, csv_bytes(line("9")))])
    assert merge_and_get_amounts_by_id() == {**first_run, 4: 1, ID_RANGE_SIZE + 6: 9}


def test_file_is_reparsed_only_when_its_layout_changes(spark, data, tmp_path):
    log = IntakeLog(spark, str(tmp_path / "intake"))

    def run_ingestion():
        tables = Tables(spark, str(data))
        batch_count = log.take_in(tables.inbox, tables.layouts, tables.payments)
        lines = spark.read.parquet(
            str(tmp_path / "intake" / "lines" / f"batch={batch_count - 1}")
        )
        return batch_count, {row.path for row in lines.collect()}

    assert run_ingestion() == run_ingestion() == (1, set(FILES))
    append_rows(
        data, "spend_files", [LATER_FILE, ("Mint/a.csv", NOON, csv_bytes(line("7")))]
    )
    assert run_ingestion() == (2, {LATER_FILE[0], "Mint/a.csv"})
    append_rows(
        data,
        "department_layouts",
        [("Mint", *RULE_TABLES["department_layouts"][0][1:])],
    )
    assert run_ingestion() == (3, {"Mint/a.csv"})
    assert rows(log.deliveries().payments, "amount") == [(3,), (7,), (5000,)]


def test_only_files_already_in_ledger_are_parsed_for_comparison(spark, data):
    tables = Tables(spark, str(data))
    lines = republication.load_republished_deliveries(
        tables.inbox, tables.layouts, tables.payments
    ).lines
    assert {row.path for row in lines.collect()} == set(FILES) - {"3/HMRC/new.csv"}


@pytest.mark.parametrize(
    "job, table, schema, key",
    [
        (
            "merge_republished_files",
            "ledger",
            republication.MERGED_LEDGER_SCHEMA,
            ["payment_id"],
        ),
        ("refresh_monthly_totals", "totals", refresh.TOTALS_SCHEMA, refresh.TOTALS_KEY),
        (
            "anomaly_changes_after_load",
            "register",
            refresh.REGISTER_SCHEMA,
            refresh.FINDING_KEY,
        ),
    ],
    ids=["ledger", "totals", "register"],
)
def test_incremental_loads_match_full_load(spark, tmp_path, job, table, schema, key):
    tables = awkward.tables(seed=3)
    data_dir = create_data_dir(tmp_path / "data", **{**tables, "spend_files": []})
    for batch in range(2):
        append_rows(tmp_path / "data", "spend_files", tables["spend_files"][batch::2])
        get_jobs()[job](spark, data_dir, str(tmp_path / "parts"))
    get_jobs()[job](spark, data_dir, str(tmp_path / "fresh"))

    def read_current_rows(output_dir):
        stored = KeyedTable(
            spark, str(tmp_path / output_dir / table), schema, key
        ).read()
        current = stored.filter("NOT resolved") if table == "register" else stored
        return rows(current.drop("payment_id"))

    assert read_current_rows("parts") == read_current_rows("fresh") != []


def test_stored_decisions_reflect_rule_payment_and_review_changes(spark, tmp_path):
    def merge_decisions(dir_name, texts, **tables):
        payments = assign_payment_ids([payment(description=text) for text in texts])
        data_dir = create_data_dir(tmp_path / dir_name, payments=payments, **tables)
        return rows(
            classification.merge_review_overrides(spark, data_dir, str(tmp_path))
        )

    def read_last_written_ids():
        return rows(
            spark.read.parquet(str(max(tmp_path.glob("decisions/0*")))), "payment_id"
        )

    reviews = [(1, 4, "Grants", NOON)]
    first_run = merge_decisions(
        "a", ["hotel", "cloud", "ink", "ink", "legal"], category_reviews=reviews
    )
    assert [row[1] for row in first_run] == [
        "Uncategorised",
        "IT",
        "Administrative",
        "Grants",
        "Legal",
    ]
    keywords = [*RULE_TABLES["category_keywords"], ("hotel", "Operations", 4)]
    for dir_name, expected_ids in (("b", [(1,), (2,), (4,), (5,)]), ("c", [])):
        assert merge_decisions(
            dir_name, ["hotel", "legal", "ink", "ink"], category_keywords=keywords
        ) == [
            (1, "Operations", "rule", False),
            (2, "Legal", "rule", False),
            (3, "Administrative", "rule", False),
            (4, "Administrative", "rule", False),
        ]
        assert read_last_written_ids() == expected_ids


def test_stored_totals_refresh_without_double_counting(spark, data, tmp_path):
    schema = "department string, month string, category string, spend decimal(38,2)"
    totals_table = KeyedTable(
        spark, str(tmp_path / "totals"), schema, refresh.TOTALS_KEY
    )

    def refresh_and_get_actions():
        result = maintenance.refresh_monthly_totals(spark, str(data), str(tmp_path))
        return [action for (action,) in rows(result, "action")]

    assert refresh_and_get_actions() == ["deleted", "inserted", "unchanged", "updated"]
    assert refresh_and_get_actions() == ["unchanged"] * 3
    assert rows(totals_table.read(), "spend") == [(3,), (4,), (30,)]
    append_rows(data, "spend_files", [LATER_FILE])
    assert refresh_and_get_actions() == ["unchanged", "unchanged", "updated"]
    assert rows(totals_table.read(), "spend") == [(3,), (30,), (5000,)]
    append_rows(
        data, "payments", assign_payment_ids([payment(1, department="DfT")], first_id=4)
    )
    assert refresh_and_get_actions() == ["unchanged", "unchanged", "updated"]
    assert rows(totals_table.read(), "spend") == [(3,), (31,), (5000,)]


def test_anomaly_register_resolves_and_reopens_findings(spark, data, tmp_path):
    register_table = KeyedTable(
        spark, str(tmp_path / "register"), refresh.REGISTER_SCHEMA, refresh.FINDING_KEY
    )

    def refresh_and_get_changes():
        result = maintenance.anomaly_changes_after_load(spark, str(data), str(tmp_path))
        return rows(result.filter("payment_amount > 0"), "anomaly_type", "change")

    def read_findings():
        return rows(
            register_table.read().filter("payment_amount > 0"),
            "anomaly_type",
            "resolved",
        )

    assert refresh_and_get_changes() == [
        ("duplicate_pattern", "new"),
        ("high_payment", "resolved"),
    ]
    assert refresh_and_get_changes() == []
    assert read_findings() == [("duplicate_pattern", False), ("high_payment", True)]
    append_rows(data, "spend_files", [LATER_FILE])
    assert refresh_and_get_changes() == [
        ("duplicate_pattern", "resolved"),
        ("high_payment", "new"),
    ]
    assert read_findings() == [("duplicate_pattern", True), ("high_payment", False)]


def test_deduplication_keeps_earliest_loaded_row_and_leaves_no_duplicates(
    spark, tmp_path
):
    earliest = payment(
        postcode=None, source_file="other.csv", loaded_at=NOON - timedelta(days=1)
    )
    payments = assign_payment_ids(
        [payment(), earliest, payment(), payment(entity="Core ")]
    )
    data_dir = create_data_dir(tmp_path / "data", payments=payments)
    summary = maintenance.remove_repeated_lines(spark, data_dir, str(tmp_path))
    assert rows(summary) == [(2, 3, 200), (4, 1, 0)]
    removed = spark.read.parquet(str(tmp_path / "removed"))
    assert rows(removed, "payment_id", "kept_payment_id") == [(1, 2), (3, 2)]
    deduplicated = spark.read.parquet(str(tmp_path / "ledger"))
    assert rows(deduplicated) == [payments[1], payments[3]]
    assert repeated_lines.find_duplicate_lines(deduplicated).isEmpty()
