import numpy as np
import pyarrow as pa
import pytest

from pursewatch.llm import decontamination, jobs
from pursewatch.sources.tables import create_literal_table
from tests.builders import assert_same_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    run_sql,
)

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, NUMBER_WORDS),
    (9, "Café au lait"),
    (2, "au"),
    (3, "?!"),
    (4, generate_text("item", 40)),
]
TEXTS = [
    "ONE, two_three\nfour five six seven eight nine TEN!",
    "one two three four five six seven eight nine",
    "ten eleven twelve",
    f"Before {NUMBER_WORDS} after CAFé au-lait.",
    "CAFÉ AU LAIT",
    "cafe aux lait",
    f"{generate_text('own', 30)} {generate_text('item', 25)} au {generate_text('more', 30)}",
]


@pytest.fixture
def benchmark(spark):
    return create_literal_table(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_job_matches_reference_sql(spark, samples):
    actual = jobs.benchmark_overlaps(spark, str(samples / "sf0.01")).collect()
    assert_same_rows(
        actual,
        run_sql(samples / "sf0.01", jobs.get_reference_sql("benchmark_overlaps")),
    )
    assert any(row.contaminated for row in actual)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 60])
def test_overlaps_match_brute_force_across_block_sizes(spark, benchmark, block_bytes):
    actual = decontamination.find_overlaps(
        create_documents_df(spark, TEXTS), benchmark, 10, block_bytes
    )
    actual = [row[2:6] for row in rows(actual)]
    assert actual == brute_force.find_overlaps(TEXTS, BENCHMARK_ITEMS)
    assert [row[1] for row in actual] == [10, 0, 0, 15, 1, 0, 26]


def test_decontaminate_removes_documents_or_spans_without_shuffle(spark, benchmark):
    docs_df = create_documents_df(spark, TEXTS[:5] + [None])
    clean_df = decontamination.decontaminate(docs_df, benchmark)
    assert rows(clean_df) == [(1, TEXTS[1]), (2, TEXTS[2]), (5, None)]
    assert (
        get_executed_plan(clean_df).count("ArrowEvalPython"),
        get_executed_plan(clean_df).count("Exchange"),
    ) == (1, 0)
    cleaned_texts = [
        text
        for _, text in rows(decontamination.decontaminate(docs_df, benchmark, "spans"))
    ]
    assert cleaned_texts == [
        "!",
        TEXTS[1],
        TEXTS[2],
        "Before  after .",
        "CAFÉ  LAIT",
        None,
    ]


def test_hash_collision_does_not_cause_false_match(monkeypatch):
    def create_constant_hasher(values):
        return lambda starts, ends: np.zeros(len(starts), np.int64)

    monkeypatch.setattr(decontamination, "SpanHasher", create_constant_hasher)
    items = pa.table({"text": [b"red fox", b"old dog"], "item_id": ["a", "b"]})
    tokenised = decontamination._TokenisedTexts([b"the old fox and the old dog"])
    index = decontamination._WindowIndex(items, 10)
    matches = [
        (row, span, index.item_ids([window]))
        for row, span, window in index.occurrences(tokenised)
    ]
    assert matches == [(0, (5, 7), {"b"})]


def test_window_shared_by_many_items_matches_once_per_occurrence():
    texts = [f"{NUMBER_WORDS} question {number}".encode() for number in range(500)] + [
        b"0 " * 500
    ]
    index = decontamination._WindowIndex(
        pa.table({"text": texts, "item_id": range(501)}), 10
    )
    tokenised = decontamination._TokenisedTexts(
        [f"{NUMBER_WORDS.upper()}, ".encode() * 100, b"0 " * 109]
    )
    matches = list(index.occurrences(tokenised))
    assert [row for row, *_ in matches] == [0] * 300 + [1] * 100
    assert index.item_ids({window for row, _, window in matches if row == 0}) == set(
        range(500)
    )
    assert index.item_ids({window for row, _, window in matches if row == 1}) == {500}
