"""Test that processing very long texts in chunks bounds memory without changing results."""

import tracemalloc
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pursewatch.llm import arrays, decontamination, simhash, toxicity
from tests.llm import brute_force
from tests.llm.made_up import generate_text

BENCHMARK_ITEMS = [(1, "a b a b a"), (2, "é"), (3, "b b"), (4, f"a {'long' * 5} b")]
TEXT_FRAGMENTS = ["a ", "B ", "a", "b", "é", " ", ",\n", "long" * 5]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=4,
)
SIZES = st.integers(1, 40)

MODEL = toxicity.ToxicityModel(np.array([1]), np.array([1.0]), 0.0)

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def overlaps(texts: list[str]) -> list[dict]:
    item_ids, item_texts = zip(*BENCHMARK_ITEMS, strict=True)
    benchmark_table = pa.table(
        {"text": pa.array(item_texts, pa.binary()), "item_id": item_ids}
    )
    broadcast_stub = SimpleNamespace(
        value=decontamination._WindowIndex(benchmark_table, 3)
    )
    batch = pa.record_batch(
        {"text": pa.array(texts, pa.binary()), "earlier": pa.nulls(len(texts))}
    )
    return decontamination._scan_batch(broadcast_stub, "found", batch)["found"]


def fingerprints(texts: list[str]) -> list[int]:
    batch = pa.record_batch({"text": pa.array(texts, pa.binary())})
    return (
        simhash._compute_fingerprints(3, batch)["fingerprint"].view(np.uint64).tolist()
    )


def toxicity_scores(texts: list[str]) -> np.ndarray:
    vocabulary = arrays.HashSet(MODEL.features)
    return toxicity._score_batch(vocabulary, MODEL, pa.record_batch({"text": texts}))[
        "score"
    ]


def toxicity_features(texts: list[str]) -> tuple[pa.RecordBatch, dict]:
    batch = pa.record_batch({"text": texts, "toxic": np.arange(len(texts)) % 2})
    (counts,) = toxicity._count_features([batch])
    vocabulary = arrays.HashSet(counts["feature"].to_numpy()[:2048])
    return counts, toxicity._vectorise_batch(vocabulary, batch)


@deterministic_settings
@given(TEXTS, SIZES)
def test_benchmark_windows_match_across_chunk_boundaries(texts, size):
    with patch.object(arrays, "STRETCH", size):
        chunked_overlaps = overlaps(texts)
    assert chunked_overlaps == overlaps(texts)
    actual = [
        (row["n_words"], row["n_hit"], row["spans"], row["item_ids"])
        for row in chunked_overlaps
    ]
    assert actual == brute_force.find_overlaps(texts, BENCHMARK_ITEMS, 3)


@deterministic_settings
@given(TEXTS, SIZES)
def test_shingles_are_counted_once_across_chunk_boundaries(texts, size):
    with patch.object(arrays, "STRETCH", size):
        assert fingerprints(texts) == [brute_force.fingerprint(text) for text in texts]


@pytest.mark.parametrize("size", [20, 300])
def test_toxicity_features_are_independent_of_chunk_size(size):
    texts = [
        generate_text("first", 400),
        "",
        generate_text("second", 3),
        generate_text("third", 200),
    ]
    expected = toxicity_features(texts)
    with patch.object(arrays, "STRETCH", size):
        assert toxicity_features(texts) == expected


@pytest.mark.parametrize("space", [" ", ""], ids=["words", "unspaced"])
@pytest.mark.parametrize(
    "work", [overlaps, fingerprints, toxicity_scores, toxicity_features]
)
def test_peak_memory_is_bounded_relative_to_text_size(work, space):
    text = f"{generate_text('long', 10_000)} ".replace(" ", space) * 100
    tracemalloc.start()
    try:
        work([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * len(text)
