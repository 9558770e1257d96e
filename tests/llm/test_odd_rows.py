"""Test every document operator on edge-case rows, conflicting column names and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from pursewatch.llm import (
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    sentence_pieces,
    simhash,
    substring_dedup,
    toxicity,
)
from pursewatch.sources.tables import create_literal_table
from tests.builders import sort_rows
from tests.llm.made_up import generate_text

SHARED = generate_text("shared", 80)
LEAK = generate_text("leak", 12)
LONG_TEXT = f"{generate_text('long', 200_000)} {LEAK}. Released under the MIT License."
ROWS = [
    (1, None, None),
    (2, "", "aa"),
    (3, SHARED, "aa"),
    (3, SHARED, "aa"),
    (None, SHARED, None),
    (4, generate_text("first of four", 60, "bb"), "bb"),
    (4, generate_text("second of four", 60, "bb"), "bb"),
    (None, generate_text("nameless", 60), "aa"),
    (5, LONG_TEXT, "aa"),
]
NULL, EMPTY, REPEATED, _, NAMELESS_COPY, FOUR, OTHER_FOUR, NAMELESS, HUGE = ROWS

# Column names that collide with the operators' intermediate columns or require quoting.
EXTRA_COLUMNS = [
    "document",
    "bytes",
    "start",
    "name",
    "rank",
    "draw",
    "salt",
    "toxic",
    "a.b",
    "c `d",
]
RESULT_COLUMNS = [
    "score",
    "Kept",
    "spans",
    "fingerprint",
    "licenses",
    "token_ids",
    "n_hit",
]


def create_labels_df(docs_df):
    labels = [(3, 1), (3, 0), (4, 0), (1, 0), (None, 1), (2, None), (99, 1)]
    return create_literal_table(docs_df.sparkSession, labels, "doc_id long, toxic int")


def create_benchmark_df(docs_df):
    items = [(7, LEAK), (7, LEAK), (None, LEAK), (8, None), (9, "")]
    return create_literal_table(
        docs_df.sparkSession, items, "item_id long, text string"
    )


OPERATORS = {
    "toxicity": lambda docs_df: toxicity.score(
        docs_df, toxicity.train(docs_df, create_labels_df(docs_df))
    ),
    "overlaps": lambda docs_df: decontamination.find_overlaps(
        docs_df, create_benchmark_df(docs_df)
    ),
    "repeats": substring_dedup.remove_repeats,
    "licenses": licenses.scan,
    "pieces": sentence_pieces.encode,
    "near": simhash.mark_near_copies,
    "exact": exact_dedup.mark_copies,
    "language": lambda docs_df: language_id.identify_languages(
        docs_df, language_id.train(docs_df)
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    def run_operator(name, rows):
        docs_df = create_literal_table(
            spark, rows, "doc_id long, text string, lang string"
        ).coalesce(2)
        extra_columns = (
            F.lit("mine").alias(column) for column in [*EXTRA_COLUMNS, *RESULT_COLUMNS]
        )
        result_df = OPERATORS[name](docs_df.select("*", *extra_columns))
        return result_df, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, bool(rows)): pool.submit(run_operator, name, rows)
            for rows in (ROWS, [])
            for name in OPERATORS
        }


@pytest.fixture
def answers(outcomes):
    def get_output_values(name, columns, *input_rows):
        output_by_input = {
            (row.doc_id, row.text, row.lang): row
            for row in outcomes[name, True].result()[1]
        }
        return [
            tuple(output_by_input[row][column] for column in columns.split())
            for row in input_rows
        ]

    return get_output_values


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_extra_columns(outcomes, name):
    result_df, output_rows = outcomes[name, True].result()
    assert sort_rows(row[:3] for row in output_rows) == sort_rows(ROWS)
    assert {row[column] for row in output_rows for column in EXTRA_COLUMNS} == {"mine"}
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_schema(outcomes, name):
    result_df, output_rows = outcomes[name, False].result()
    assert (output_rows, result_df.dtypes) == (
        [],
        outcomes[name, True].result()[0].dtypes,
    )


def test_exact_dedup(answers):
    actual = answers("exact", "keep_id group_size kept", *ROWS)
    assert actual == [
        (2, 2, False),
        (2, 2, True),
        (3, 3, True),
        (3, 3, True),
        (3, 3, False),
        (4, 1, True),
        (4, 1, True),
        (None, 1, True),
        (5, 1, True),
    ]


def test_near_dedup(answers):
    actual = answers(
        "near", "component_id kept", NULL, EMPTY, REPEATED, NAMELESS_COPY, NAMELESS
    )
    assert actual == [(1, True), (1, False), (3, True), (3, False), (None, True)]
    assert answers("near", "fingerprint", NULL, EMPTY) == [(0,), (0,)]
    assert answers("near", "kept", FOUR, OTHER_FOUR) == [(True,), (True,)]


def test_substring_dedup(answers):
    actual = answers("repeats", "kept_bytes", NULL, REPEATED, NAMELESS_COPY, FOUR, HUGE)
    assert actual == [
        (b"",),
        (b"",),
        (b"",),
        (FOUR[1].encode(),),
        (LONG_TEXT.encode(),),
    ]


def test_benchmark_overlaps(answers):
    actual = answers("overlaps", "n_words n_hit item_ids", NULL, EMPTY, HUGE)
    assert actual == [(0, 0, []), (0, 0, []), (200_017, 12, [7])]


def test_license_detection(answers):
    actual = answers("licenses", "licenses terms", NULL, EMPTY, HUGE)
    assert actual == [([], "none"), ([], "none"), (["MIT"], "permissive")]


def test_sentencepiece_encoding(answers):
    assert answers("pieces", "token_ids", NULL, EMPTY) == [([],), ([],)]
    assert set(answers("pieces", "parity round_trip", *ROWS)) == {(True, True)}


def test_language_identification(answers):
    assert answers("language", "lang_pred score", NULL, EMPTY) == [
        ("und", 0),
        ("und", 0),
    ]
    actual = answers("language", "lang_pred", NAMELESS_COPY, FOUR, HUGE)
    assert actual == [("aa",), ("bb",), ("aa",)]


def test_toxicity(answers):
    assert answers("toxicity", "score", NULL) == answers("toxicity", "score", EMPTY)
    assert answers("toxicity", "predicted", NULL, REPEATED, FOUR) == [(0,), (1,), (0,)]
