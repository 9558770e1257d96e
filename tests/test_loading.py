"""Tests for file ingestion. The malformed files are synthetic test data."""

import codecs
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pursewatch import uk_rules
from pursewatch.operators import delivery_checks, ingest
from pursewatch.plans import loading
from pursewatch.rules import RuleBook
from pursewatch.schemas import STANDARD_COLUMNS
from pursewatch.sources import csv_blocks, csv_records
from pursewatch.sources.deliveries import WHOLE_FILE_SETTING, read_delivery_tree
from tests.builders import (
    HEADER,
    csv_bytes,
    create_data_dir,
    deliveries,
    inbox,
    line,
    rows,
    write_files,
)

SMALL_SPLITS_CONF = {
    WHOLE_FILE_SETTING: "5000",
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


@pytest.fixture(scope="module")
def layouts(spark):
    return RuleBook.built_in(spark).layouts


def test_raw_line_is_converted_to_standard_payment(spark, layouts):
    content = (
        ",".join(uk_rules.HEADERS["DfT"]) + "\r\n"
        'Transport,Core ,15/01/2025,Cap Grt,Roads, Alpha Ltd ,007,"£1,500,000.00",#Bridge,ZZ1 1ZZ\n'
        "Transport,Core,2025-01-16,Sundry,Roads,Beta Ltd,008,30000,,"
    )
    payments = ingest.standardise_payments(
        inbox(spark, {"x/DfT/jan 2025.csv": content.encode()}), layouts
    )
    assert rows(payments) == [
        (
            "DfT",
            "Core ",
            "Roads",
            "007",
            date(2025, 1, 15),
            Decimal(1_500_000),
            "Cap Grt",
            "ALPHA LTD",
            "Bridge",
            "ZZ1 1ZZ",
            "jan 2025.csv",
            "2025-01",
        )
    ]


def test_columns_resolve_by_name_using_first_duplicate_header(spark, layouts):
    files = {
        "HMRC/plain.csv": csv_bytes(line("5")),
        "HMRC/turned.csv": csv_bytes(
            [*line("5")[::-1], "9"], header=[*HEADER[::-1], "Amount"]
        ),
    }
    first, second = rows(
        ingest.standardise_payments(inbox(spark, files), layouts).drop("source_file")
    )
    assert first == second


def test_description_falls_back_to_expense_type_only_if_column_is_missing(
    spark, layouts
):
    files = {
        "HMRC/a.csv": csv_bytes(line(text="")),
        "Home Office/a.csv": csv_bytes(
            line()[:8], header=uk_rules.HEADERS["Home Office"][:8]
        ),
    }
    payments = ingest.standardise_payments(inbox(spark, files), layouts)
    assert rows(payments, "department", "description") == [
        ("HMRC", ""),
        ("Home Office", "Sundry"),
    ]


def test_audit_reports_first_skip_reason_per_file(spark, layouts):
    files = {
        "HMRC/2025/a.csv": csv_bytes(line()),
        "HMRC/b.csv": codecs.BOM_UTF8 + b"\n\r\n",
        "HMRC/c.csv": b"A title\n" + csv_bytes(line()),
        "HMRC/d.csv": csv_bytes(line(), header=[name.title() for name in HEADER]),
        "HMRC/e.csv": csv_bytes(),
        "HMRC/f.csv": codecs.BOM_UTF8
        + csv_bytes(line(), line()[:8], ["", ""], [], line("n/a")),
        "HMRC/g.csv": csv_bytes(line()) + b'a,"never closed\nb,c\n',
        "HMRC/h.txt": csv_bytes(line()),
    }
    audit = ingest.audit(ingest.load_lines(inbox(spark, files), layouts))
    assert [row[1:] for row in rows(audit, "path", "status", "kept", "dropped")] == [
        ("unknown_department", 0, 0),
        ("empty", 0, 0),
        ("malformed", 0, 0),
        ("missing_headers", 0, 0),
        ("loaded", 0, 0),
        ("loaded", 2, 2),
        ("loaded", 1, 1),
    ]


def test_no_loadable_files_returns_empty_table_with_standard_columns(spark, layouts):
    payments = ingest.standardise_payments(
        inbox(spark, {"Other/a.csv": csv_bytes(line())}), layouts
    )
    assert tuple(payments.columns) == STANDARD_COLUMNS
    assert payments.isEmpty()


def test_preserves_long_fields_bare_carriage_returns_and_unescaped_quotes(
    spark, layouts
):
    texts = sorted(["x" * 300_000, "one\rtwo", '12" pipe', "a\0b"])
    content = (
        csv_bytes() + "\n".join(",".join(line(text=text)) for text in texts).encode()
    )
    payments = ingest.standardise_payments(
        inbox(spark, {"HMRC/a.csv": content}), layouts
    )
    assert rows(payments, "description") == [(text,) for text in texts]


def test_chunking_large_files_does_not_change_results(spark, layouts):
    records = [
        line(str(n) if n % 7 else "?", text=f'two\n"lines" £{n}') for n in range(60)
    ]
    files = inbox(
        spark,
        {
            "HMRC/good.csv": codecs.BOM_UTF8
            + b"\n"
            + csv_bytes(*records, ending="\r\n")
            + b"\n\n",
            "HMRC/wide at the end.csv": csv_bytes(*records, [*line(), "one more"]),
        },
    )
    assert csv_blocks.read_blocks(files, piece_bytes=300).count() > 20
    assert rows(ingest.load_lines(files, layouts, piece_bytes=300)) == rows(
        ingest.load_lines(files, layouts)
    )
    assert rows(
        delivery_checks.profile_columns(files, layouts, piece_bytes=300)
    ) == rows(delivery_checks.profile_columns(files, layouts))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b",", b'"', b"\n", b"\r", b"\r\n", b"a", b"\xa3", codecs.BOM_UTF8]
        )
    ),
    st.integers(1, 8),
)
def test_chunking_preserves_records_for_arbitrary_bytes(tokens, chunk_bytes):
    content = b"".join(tokens)
    header, *records = list(csv_records.split_records(content, "utf-8")) or [[]]
    parsed_records = []
    for chunk, record_offset, max_fields in csv_records.split_into_chunks(
        content, chunk_bytes
    ):
        chunk_header, *chunk_records = list(
            csv_records.split_records(chunk, "utf-8")
        ) or [[]]
        assert (chunk_header, record_offset) == (header, len(parsed_records))
        assert max_fields == max(map(len, records), default=0)
        parsed_records += chunk_records
    assert parsed_records == records


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([b",", b'"', b"\n", b"\r", b"a"])))
def test_unclosed_quote_detection_matches_parser(tokens):
    content = b"".join([*tokens, b"\n"])
    *_, last_record = csv_records.split_records(content + b"next", "utf-8")
    assert csv_records.ends_inside_quotes(content) == (last_record != ["next"])


def test_chunked_read_of_oversized_files_matches_whole_file_read(
    spark, layouts, tmp_path, configure
):
    texts = ["plain", 'two\r\n"lines"', "\n\n\n\n,\n\n\n", '"\n"\n"', "Café"]
    records = [
        line(str(n) if n % 7 else "?", text=texts[n * n % 11 % 5]) for n in range(300)
    ]
    blank_prefix = codecs.BOM_UTF8 + b"\n" * 9
    unescaped_quote_lines = b"".join(
        ",".join(line(text=f'{n}" pipe')).encode() + b"\n" for n in range(9)
    )
    write_files(
        tmp_path,
        {
            "HMRC/a+b %20 [1] é.csv": blank_prefix
            + csv_bytes(*records)
            + unescaped_quote_lines,
            "HMRC/windows.csv": csv_bytes(
                *records, encoding="cp1252", ending="\r\n"
            ).rstrip(),
            "HMRC/wide at the end.csv": csv_bytes(*records, [*line(), "one more"]),
            "HMRC/only a header.csv": csv_bytes() + b"\r\n" * 2600,
            "HMRC/blank.csv": b"\r\n" * 2600,
            "HMRC/small.csv": csv_bytes(line()),
        },
    )
    expected = rows(
        ingest.load_lines(read_delivery_tree(spark, str(tmp_path)).inbox, layouts)
    )
    configure(SMALL_SPLITS_CONF)
    chunks = read_delivery_tree(spark, str(tmp_path)).inbox
    assert chunks.count() > 100
    assert rows(ingest.load_lines(chunks, layouts)) == expected
    assert ingest.discover_files(chunks, layouts).count() == 6


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b",", b'"', b"\n", b"\r", b"\r\n", b"a", codecs.BOM_UTF8])
    )
)
def test_first_record_can_be_parsed_from_file_prefix(tokens):
    content = b"".join(tokens)
    prefix = content[: csv_records.find_first_record_end(content)]
    all_records = list(csv_records.split_records(content, "utf-8"))
    assert list(csv_records.split_records(prefix, "utf-8")) == all_records[:1]


@pytest.mark.parametrize(
    "texts",
    [["x" * 100 + "\nend"] * 300, ["short", "a line\n" * 3000 + "end", "short"]],
    ids=["every run ends inside quotes", "one record spans many runs"],
)
def test_loads_oversized_file_with_multiline_records(
    spark, layouts, tmp_path, configure, texts
):
    write_files(
        tmp_path, {"HMRC/a.csv": csv_bytes(*(line(text=text) for text in texts))}
    )
    configure(
        {
            WHOLE_FILE_SETTING: "5000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        }
    )
    chunks = read_delivery_tree(spark, str(tmp_path)).inbox
    lines = ingest.load_lines(chunks, layouts)
    assert rows(lines, "record_no", "description") == list(enumerate(texts, start=1))
    max_chunk_bytes = max(len(chunk.content) for chunk in chunks.collect())
    assert max_chunk_bytes < 2500 + max(map(len, texts))


def test_loads_paths_hidden_by_spark_regardless_of_file_size(
    spark, layouts, tmp_path, configure
):
    hidden_paths = [
        "HMRC/_jan.csv",
        "HMRC/.feb é.csv",
        "_old/HMRC/mar.csv",
        "_year=25/HMRC/apr.csv",
    ]
    root = tmp_path / "drops [1] 100%"
    write_files(root, dict.fromkeys(hidden_paths, csv_bytes(line())))
    write_files(root, {"HMRC/_huge.csv": csv_bytes(*[line()] * 100)})
    configure({WHOLE_FILE_SETTING: "1000"})
    tree = read_delivery_tree(spark, str(root))
    audit = ingest.build_full_audit(ingest.load_lines(tree.inbox, layouts), tree.paths)
    assert rows(audit, "status", "kept") == [*[("loaded", 1)] * 4, ("loaded", 100)]


def test_audit_lists_missing_headers(spark, layouts):
    files = {"HMRC/a.csv": csv_bytes(header=HEADER[2:]), "HMRC/b.csv": csv_bytes()}
    audit = ingest.audit(ingest.load_lines(inbox(spark, files), layouts))
    assert rows(audit, "missing_headers") == [("",), ("Department family|Entity",)]


def test_oversized_file_with_unclosed_quote_is_malformed(
    spark, layouts, tmp_path, configure
):
    write_files(
        tmp_path, {"HMRC/a.csv": csv_bytes(line()) + b'"' + b"never closed\n" * 500}
    )
    configure(SMALL_SPLITS_CONF)
    lines = ingest.load_lines(read_delivery_tree(spark, str(tmp_path)).inbox, layouts)
    assert rows(ingest.audit(lines), "status", "kept") == [("malformed", 0)]


def test_reads_directory_tree_as_inbox(spark, layouts, tmp_path):
    files = {
        "x/HMRC/a+b %20 (1) é.csv": csv_bytes(line()),
        "x/y/Home Office/empty 100%.csv": b"",
        "HMRC/2025/a.csv": csv_bytes(line()),
        "HMRC/loud.CSV": csv_bytes(line()),
    }
    write_files(tmp_path, files)
    lines = ingest.load_lines(read_delivery_tree(spark, str(tmp_path)).inbox, layouts)
    assert rows(lines, "department", "source_file", "status") == [
        ("2025", "a.csv", "unknown_department"),
        ("HMRC", "a+b %20 (1) é.csv", "loaded"),
        ("Home Office", "empty 100%.csv", "empty"),
    ]


def test_quarantine_preserves_all_fields_of_rejected_record(spark, tmp_path):
    files = deliveries({"HMRC/a.csv": csv_bytes(line(), line("(5)"))})
    data_dir = create_data_dir(tmp_path / "data", spend_files=files)
    rejected = loading.quarantine_rejected_lines(spark, data_dir, str(tmp_path))
    assert rows(rejected) == [("HMRC/a.csv", 2, "01/01/2024", "(5)", "bad_amount")]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantined, "header", "cells") == [(list(HEADER), line("(5)"))]


def test_cp1252_files_are_recovered_and_stored(spark, tmp_path):
    files = {
        "HMRC/windows.csv": csv_bytes(
            line("£5", text="Café –"), line("7"), encoding="cp1252"
        ),
        "HMRC/valid.csv": csv_bytes(line(text="\N{REPLACEMENT CHARACTER}")),
    }
    data_dir = create_data_dir(tmp_path / "data", spend_files=deliveries(files))
    comparison = loading.recover_misencoded_files(spark, data_dir, str(tmp_path))
    assert rows(comparison) == [
        ("HMRC/windows.csv", "loaded", "loaded", 1, 2, 7.0, 12.0)
    ]
    recovered = spark.read.parquet(str(tmp_path / "recovered"))
    assert tuple(recovered.columns) == STANDARD_COLUMNS
    assert rows(recovered, "amount", "description") == [(5, "Café –"), (7, "Misc")]
