import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pursewatch.llm.frames import store
from pursewatch.sources.tables import create_literal_table
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.made_up import generate_text, read_sample_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NEARLY = generate_text("nearly", 30_000)
LEAK = generate_text("leak", 10, "bb")
TEST_DOCUMENTS = [
    (1, None, "aa"),
    (2, "", None),
    (3, "1, 2, 3!", "aa"),
    (4, generate_text("copy", 50), "aa"),
    (5, generate_text("copy", 50), "aa"),
    (5, generate_text("copy", 50), None),
    (6, NEARLY, "aa"),
    (7, f"{NEARLY} kaki", "aa"),
    (8, f"{generate_text(8, 50, 'bb')} {LEAK}", "bb"),
    (9, generate_text(9, 50, "bb"), "bb"),
    (9, generate_text("same id", 50, "bb"), None),
    (None, generate_text("nameless", 50), "aa"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_literal_table(spark, [(1, LEAK)], "item_id long, text string")
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    create_literal_table(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, data_dir):
    docs_df = create_literal_table(
        spark, [(*row, None, None) for row in TEST_DOCUMENTS], DOCUMENT_SCHEMA
    ).coalesce(2)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "kept", "n_hit", "token_ids"], F.lit("mine"))
    )
    input_rows = rows(docs_df)
    retained_ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, data_dir))
        retained_ids_per_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
        assert name == "sentencepiece_encoding" or set(rows(docs_df)) <= set(input_rows)
    assert retained_ids_per_stage == [
        [None, 4, 5, 5, 6, 7, 8, 9, 9],
        [None, 5, 6, 7, 8, 9, 9],
        [None, 5, 6, 8, 9, 9],
        [None, 5, 6, 9, 9],
        [None, 5, 6, 9, 9],
    ]


def test_empty_corpus_returns_empty_output(spark, data_dir):
    assert rows(corpus_pipeline.run(spark, data_dir)) == []


def test_pipeline_matches_brute_force(spark, samples):
    docs = sorted(read_sample_rows(samples / "sf0.01", "documents"))
    distinct_texts = {
        doc_id: text for text, doc_id in {doc[1]: doc[0] for doc in docs}.items()
    }
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in distinct_texts.items()
    }
    canonical_ids = sorted(
        set(brute_force.group_near_duplicates(fingerprints).values())
    )
    benchmark_items = read_sample_rows(samples / "sf0.01", "benchmark")
    overlaps = brute_force.find_overlaps(
        [distinct_texts[doc_id] for doc_id in canonical_ids], benchmark_items
    )
    clean_ids = [
        doc_id
        for doc_id, overlap in zip(canonical_ids, overlaps, strict=True)
        if not overlap[1]
    ]
    result_df = corpus_pipeline.run(spark, str(samples / "sf0.01"))
    assert rows(result_df, "doc_id", "parity", "round_trip") == [
        (doc_id, True, True) for doc_id in clean_ids
    ]
