"""Cluster near-duplicates by SimHash fingerprint (Charikar, 2002), blocking on Golay-code keys.

Only distinct fingerprints are searched, so a group of exact duplicates costs the same as one
document. Fingerprints that share a key are joined within a task and verified by Hamming distance.
Each task emits just enough edges to preserve its connected components, rather than all pairs.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pursewatch.llm.arrays import iter_chunk_spans
from pursewatch.llm.batches import with_batch_columns, rebatch_by_key
from pursewatch.llm.frames import (
    DOCUMENT_KEY_EXPR,
    TEXT_BYTES_EXPR,
    join_on_document_key,
    filter_by_document_keys,
    store,
    with_group_aggregates,
)
from pursewatch.llm.golay import MAX_DISTANCE, GolayKeys
from pursewatch.primitives.components import connected_components
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.shipping import register_module_by_value
from pursewatch.primitives.sizing import get_shuffle_partitions

register_module_by_value(__name__)

SHINGLE_WORDS = 3

_SEED = 42
_REST_OF_WORD_PATTERN = re.compile(rb"\S*")
_SHINGLES_PER_BATCH = 65_535
_ROWS_PER_JOIN = 20_000
_MIN_ROWS_PER_TASK = 10_000

Batches = Iterator[pa.RecordBatch]


def mark_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Mark near-duplicates by adding ``fingerprint``, ``component_id`` and ``kept`` columns.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ID in the connected component, with nulls ordered last, and
    ``kept`` is true for that document. Texts without words have a fingerprint of zero and are
    matched like any other. Rows with the same ID and text get the same values.
    """
    return join_on_document_key(
        docs, _assign_components(docs, shingle_words, max_distance)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row per near-duplicate cluster, keeping the one with the smallest ID."""
    return filter_by_document_keys(
        docs, _assign_components(docs, shingle_words, max_distance).filter("kept")
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, with each bit set if it is set in over half the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Every occurrence of a
    shingle is counted, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    return with_batch_columns(
        docs,
        {"text": TEXT_BYTES_EXPR},
        fingerprint_fn,
        "fingerprint long",
        slice_bytes=2 << 20,
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct fingerprints into near-duplicate clusters.

    The edges give the same connected components as all pairs within ``max_distance``. Buckets
    larger than ``tile_rows`` are split into parts of about that size, and each pair of parts is
    compared in its own tile, so no task holds a large bucket and no pair is missed.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The keys guarantee distances from 0 to {MAX_DISTANCE} only.")
    # Each 8-byte fingerprint expands to dozens of rows, so the scan's partitions are too large.
    num_partitions = min(
        1 + fingerprints_df.count() // _MIN_ROWS_PER_TASK,
        get_shuffle_partitions(fingerprints_df),
    )
    repartitioned_df = fingerprints_df.select("fingerprint").repartition(num_partitions)
    keyed_df = repartitioned_df.mapInArrow(
        partial(_generate_fuzzy_keys, GolayKeys()), "fingerprint long, key long"
    )
    hot_keys_df = keyed_df.groupBy("key").count().filter(f"count > {tile_rows}")
    split_counts_df = store(
        hot_keys_df.selectExpr("key", f"ceil(count / {tile_rows}) AS parts")
    )
    return (
        join_lookup(keyed_df, split_counts_df, ["key"], "left")
        .fillna(1, "parts")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(
            "fingerprint",
            "xxhash64(key, least(part, other), greatest(part, other)) AS tile",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_verify_candidate_edges, max_distance), "a long, b long")
        .distinct()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    texts_df = docs.selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", "text")
    fingerprints_df = store(with_fingerprints(texts_df, shingle_words).drop("text"))
    edges_df = find_near_duplicate_edges(
        store(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    components_df = connected_components(edges_df).selectExpr(
        "node AS fingerprint", "component"
    )
    assignments_df = join_lookup(
        fingerprints_df, components_df, ["fingerprint"], "left"
    ).selectExpr(
        "document", "fingerprint", "coalesce(component, fingerprint) AS component"
    )
    min_document_agg = ("min", "struct(document.doc_id IS NULL AS nameless, document)")
    return with_group_aggregates(
        assignments_df.distinct(), ["component"], keeper=min_document_agg
    ).selectExpr(
        "document",
        "fingerprint",
        "keeper.document.doc_id AS component_id",
        "document = keeper.document AS kept",
    )


def _compute_fingerprints(
    shingle_words: int, batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    bit_weights = np.zeros((len(batch), 64), np.int64)
    for row_weights, text in zip(bit_weights, batch["text"].to_pylist(), strict=True):
        for shingles in _iter_shingles(text, shingle_words):
            hashes = map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)
            )
            while len(
                hash_batch := np.fromiter(
                    islice(hashes, _SHINGLES_PER_BATCH), np.uint64
                )
            ):
                bit_counts = (
                    np.unpackbits(hash_batch.view(np.uint8))
                    .reshape(-1, 64)
                    .sum(0, np.uint16)
                )
                row_weights += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return {"fingerprint": np.packbits(bit_weights > 0).view(np.int64)}


def _iter_shingles(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[tuple[bytes, ...]]]:
    """Yield the shingles that end in each chunk of text, carrying trailing words into the next."""
    words, word_count = [], 0
    for start, end in iter_chunk_spans(text, _REST_OF_WORD_PATTERN):
        overlap, words = (
            words[max(len(words) - shingle_words + 1, 0) :],
            text[start:end].lower().split(),
        )
        word_count += len(words)
        words[:0] = overlap
        yield zip(
            *(islice(words, offset, None) for offset in range(shingle_words)),
            strict=False,
        )
    if 0 < word_count < shingle_words:
        yield [tuple(words)]


def _generate_fuzzy_keys(golay: GolayKeys, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints, keys = golay.keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"fingerprint": fingerprints, "key": keys})


def _verify_candidate_edges(max_distance: int, batches: Batches) -> Batches:
    """Self-join rows sorted by tile and link each match to its component's smallest fingerprint."""
    for batch in rebatch_by_key(batches, "tile", _ROWS_PER_JOIN):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        distinct_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct_fingerprints))
        rows = np.arange(len(tiles))
        for offset in count(1):
            rows = rows[rows + offset < len(tiles)]
            rows = rows[tiles[rows] == tiles[rows + offset]]
            if not len(rows):
                break
            diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            matched_rows = rows[np.bitwise_count(diff_bits) <= max_distance]
            roots = _union_roots(
                roots, nodes[matched_rows], nodes[matched_rows + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "a": distinct_fingerprints[roots[non_roots]],
                "b": distinct_fingerprints[non_roots],
            }
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of ``left`` and ``right`` pairwise and return each node's root."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
