import random
from itertools import combinations, product

import numpy as np
import pytest

from pursewatch.llm import golay, jobs, simhash
from pursewatch.sources.tables import create_literal_table
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.made_up import create_documents_df, generate_text, read_sample_rows


def to_signed_int64(values) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def test_golay_words_decode_to_one_or_six_indices_and_cover_all_indices():
    words = np.random.default_rng(1).integers(0, 1 << 23, 50_000)
    word_positions, indices = golay.GolayKeys().indices(words, tolerance=2)
    assert set(np.bincount(word_positions)) == {1, 6}
    assert set(indices) == set(range(4096))


def test_key_families_cover_every_distribution_of_up_to_three_bit_errors():
    for segment_errors in product(range(4), repeat=len(golay.SEGMENTS)):
        if sum(segment_errors) <= 3:
            assert (
                (np.array(golay.KEY_FAMILIES) >= segment_errors).all(axis=1).any()
            ), segment_errors


@pytest.mark.parametrize(
    "centre", [0, 2**64 - 1, 0x0123456789ABCDEF, 0xDEADBEEF5EED0BAD]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(centre):
    bit_flips = [bits for count in (1, 2, 3) for bits in combinations(range(64), count)]
    neighbours = to_signed_int64(
        [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    )
    key_generator = golay.GolayKeys()
    fingerprints, keys = key_generator.keys(neighbours)
    assert set(
        fingerprints[np.isin(keys, key_generator.keys(to_signed_int64([centre]))[1])]
    ) == set(neighbours)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        "one",
        "One two",
        "a b c",
        "A\tb\x0b\r\nc ",
        "É x",
        "é\u00a0x y z\x1c",
        "a b a b a b",
    ]
    texts += [" \n", generate_text("longer than one round of votes", 66_000)]
    actual = rows(simhash.with_fingerprints(create_documents_df(spark, texts)))
    assert [row[2] % 2**64 for row in actual] == [
        brute_force.fingerprint(text) for text in texts
    ]
    assert (
        actual[2][2] == actual[3][2] == spark.sql("SELECT xxhash64('a b c')").first()[0]
    )


@pytest.mark.parametrize("distance, tile_rows", [(3, 1024), (3, 8), (1, 8)])
def test_connected_components_match_brute_force_across_tile_sizes(
    spark, distance, tile_rows
):
    rng = random.Random(2)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for centre in list(fingerprints)[:3]:
        for _ in range(200):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            )
    fingerprints = to_signed_int64(list(fingerprints)).tolist()
    fingerprints_df = create_literal_table(
        spark, zip(fingerprints, strict=True), "fingerprint long"
    )
    edges = rows(
        simhash.find_near_duplicate_edges(fingerprints_df, distance, tile_rows)
    )
    expected = brute_force.group_near_duplicates(
        {value: value for value in fingerprints}, distance
    )
    assert brute_force.find_connected_components(fingerprints, edges) == expected


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text("chain", 3000).split()
    texts = []
    for step in range(40):
        words[step * 70] = f"edit{step}"
        texts.append(" ".join(words))
    texts = [generate_text("other", 3000), *reversed(texts)]
    fingerprints = dict(enumerate(map(brute_force.fingerprint, texts)))
    assert (fingerprints[1] ^ fingerprints[40]).bit_count() > 3
    assert set(brute_force.group_near_duplicates(fingerprints).values()) == {0, 1}
    assert rows(
        simhash.drop_near_duplicates(create_documents_df(spark, texts)), "doc_id"
    ) == [(0,), (1,)]


def test_job_matches_brute_force(spark, samples):
    docs = read_sample_rows(samples / "sf0.01", "documents")
    fingerprints = {doc[0]: brute_force.fingerprint(doc[1]) for doc in docs}
    groups = brute_force.group_near_duplicates(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert rows(jobs.near_copy_groups(spark, str(samples / "sf0.01"))) == expected


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        simhash.find_near_duplicate_edges(
            spark.range(1).toDF("fingerprint"), max_distance=4
        )
