import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pursewatch.llm import jobs, substring_dedup, suffix_buckets
from pursewatch.llm.arrays import pack_bytes
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.made_up import create_documents_df, generate_text, read_sample_rows

REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from([b"a", b"b ", b"aaaaaaaa", b"\xff\0 abab"])).map(b"".join),
    min_size=1,
)


def run_substring_dedup(spark, texts, *options) -> list[tuple]:
    output_rows = substring_dedup.remove_repeats(
        create_documents_df(spark, texts), *options
    ).collect()
    return [
        ([tuple(span) for span in row.spans], row.kept_bytes)
        for row in sorted(output_rows)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_TEXTS, st.integers(8, 40))
def test_bucket_pointers_rank_windows_in_suffix_array_order(texts, length):
    packed = pack_bytes(texts)
    starts, pointers = suffix_buckets.refine_buckets(packed, length)
    windows = [packed.values[start : start + length].tobytes() for start in starts]
    assert len(windows) == sum(max(len(text) - length + 1, 0) for text in texts)
    sorted_windows = sorted(set(windows))
    assert np.unique(pointers, return_inverse=True)[1].tolist() == [
        *map(sorted_windows.index, windows)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_TEXTS, st.integers(1, 8))
def test_each_window_is_in_one_piece_and_equal_windows_share_a_bucket_key(
    texts, stride
):
    packed = pack_bytes(texts)
    length = 24
    key_by_window = {}
    window_count = 0
    for start, end, bucket_key in zip(
        *suffix_buckets.split_into_pieces(packed, length, stride), strict=True
    ):
        assert length <= end - start < length + stride
        for offset in range(start, end - length + 1):
            assert (
                key_by_window.setdefault(
                    packed.values[offset : offset + length].tobytes(), bucket_key
                )
                == bucket_key
            )
            window_count += 1
    assert window_count == sum(max(len(text) - length + 1, 0) for text in texts)


def test_job_matches_brute_force(spark, samples):
    docs = sorted(read_sample_rows(samples / "sf0.001", "documents"))
    expected = [
        (
            doc[0],
            size := len(doc[1].encode()),
            size - len(kept_bytes),
            len(spans),
            digest.hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs,
            brute_force.remove_repeated_spans([doc[1] for doc in docs], 200),
            strict=True,
        )
        for digest in [hashlib.sha256(kept_bytes)]
    ]
    assert rows(jobs.repeated_passages(spark, str(samples / "sf0.001"))) == expected
    assert any(row[2] for row in expected)


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    min_length_passage, short_passage, split_passage, high_offset_passage = (
        generate_text(seed, 80)[:200] for seed in range(4)
    )
    texts = [
        f"1{min_length_passage}2",
        f"3{min_length_passage}4",
        f"5{short_passage[1:]}6",
        f"7{short_passage[1:]}8",
        split_passage[:100],
        split_passage[100:],
        split_passage,
        "x" * 200,
        "y" * 201,
        f"{generate_text('filler', 20_000)[:65_450]}<{high_offset_passage}>",
        f"é{high_offset_passage}è",
    ]
    actual = run_substring_dedup(spark, texts)
    assert actual == brute_force.remove_repeated_spans(texts, 200)
    assert [spans for spans, _ in actual] == [
        *[[(1, 201)]] * 2,
        *[[]] * 6,
        [(0, 201)],
        [(65_451, 65_651)],
        [(2, 202)],
    ]


@pytest.mark.parametrize("length, bucket_limit", [(200, 3), (12, 1)])
def test_splitting_skewed_buckets_does_not_change_result(spark, length, bucket_limit):
    rng = random.Random(length)
    passage = generate_text("everywhere", 70)
    texts = [
        generate_text(seed, 9)
        + passage[rng.randrange(150) : rng.randrange(250, 400)]
        + generate_text(-seed, 9)
        for seed in range(1, 60)
    ]
    texts += [
        "ab" * rng.randrange(90, 300) + generate_text(seed, 5) for seed in range(9)
    ]
    assert run_substring_dedup(
        spark, texts, length, bucket_limit
    ) == brute_force.remove_repeated_spans(texts, length)
