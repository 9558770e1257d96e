"""Remove duplicate substrings using a distributed suffix array built bucket by bucket.

1. Suffixes are partitioned into initial buckets by a long q-gram, called the core. Adjacent
   suffixes with the same core are grouped into one piece, so a row represents about 60 suffixes.
2. Bucket sizes are counted from hashes only. Single-piece buckets need no further work, so only
   the pieces in larger buckets are extracted from the texts.
3. Those pieces are shuffled by core, and each task applies bucket-pointer refinement until its
   buckets contain identical windows. This compares bytes, so a hash collision only enlarges a bucket.
4. Buckets too large for one task go through the same steps again with longer cores.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pursewatch.llm.arrays import merge_spans, pack_bytes, expand_ranges
from pursewatch.llm.batches import with_batch_columns, slice_batches, rebatch_by_key
from pursewatch.llm.frames import (
    DOCUMENT_KEY_EXPR,
    TEXT_BYTES_EXPR,
    join_on_document_key,
    find_hot_keys,
    store,
    store_result,
)
from pursewatch.llm.suffix_buckets import (
    GRAM_BYTES,
    split_into_pieces,
    find_repeated_spans,
)
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

_FRAGMENT_WINDOWS = 1 << 16
_PIECES_PER_SORT = 512
_MAX_CACHED_PIECES = 100_000

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_limit: int = 4096
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Adds ``spans``, the maximal removed ranges as half-open byte offsets into the UTF-8 text, and
    ``kept_bytes``, the remaining bytes. A span boundary may fall inside a character. All
    occurrences are removed, including those that overlap or are in the same document, and matches
    never cross document boundaries. Nothing is removed from null or empty texts or those shorter
    than ``min_bytes``. Duplicate rows count as separate occurrences.

    ``bucket_limit`` caps the number of pieces in any bucket a task sorts. It does not affect the
    result.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {GRAM_BYTES}.")

    def aggregate_document_spans() -> DataFrame:
        spans_df = _find_duplicate_spans(
            _split_into_fragments(docs, min_bytes), min_bytes, bucket_limit
        )
        return aggregate(
            spans_df, ["document"], spans="collect_set(shiftleft(start, 32) + end)"
        )

    return with_batch_columns(
        join_on_document_key(
            docs, store_result(docs.sparkSession, aggregate_document_spans)
        ),
        {"text": TEXT_BYTES_EXPR, "spans": "coalesce(spans, array())"},
        _remove_spans,
        "spans array<struct<start: int, end: int>>, kept_bytes binary",
        slice_bytes=2 << 20,
    )


def _split_into_fragments(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded-size fragments that overlap so each window is in exactly one."""
    return (
        docs.selectExpr(
            f"{DOCUMENT_KEY_EXPR} AS document", f"{TEXT_BYTES_EXPR} AS bytes"
        )
        .filter(f"length(bytes) >= {length}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(bytes) - {length}, {_FRAGMENT_WINDOWS})) AS start",
        )
        .selectExpr(
            f"substring(bytes, start + 1, {_FRAGMENT_WINDOWS + length - 1}) AS bytes",
            "document",
            "start",
        )
    )


def _find_duplicate_spans(
    fragments_df: DataFrame, length: int, bucket_limit: int
) -> DataFrame:
    """Return the ``document``, ``start`` and ``end`` of each duplicate span. Spans may overlap."""
    max_stride = max((length - GRAM_BYTES + 1) // 2, 1)
    span_columns = ["document", "start", "end"]
    span_dfs = []
    for stride in sorted({max_stride, max(max_stride // 8, 1), 1}, reverse=True):
        pieces_df = store(
            _find_candidate_pieces(fragments_df, length, stride, bucket_limit)
        )
        buckets_df = pieces_df.filter("bytes IS NOT NULL AND NOT crowded").drop(
            "crowded"
        )
        span_dfs += [
            pieces_df.filter("bytes IS NULL").select(span_columns),
            buckets_df.repartition("core")
            .sortWithinPartitions("core")
            .mapInArrow(
                partial(_sort_buckets, length), pieces_df.select(span_columns).schema
            ),
        ]
        oversized_df = pieces_df.filter("bytes IS NOT NULL AND crowded")
        if oversized_df.isEmpty():
            break
        fragments_df = oversized_df.select("bytes", "document", "start")
    else:
        # At stride 1, each piece is a single window and its own core, so no refinement is needed.
        duplicates_df = oversized_df.groupBy("bytes").count().filter("count > 1")
        span_dfs.append(
            join_lookup(oversized_df, duplicates_df, ["bytes"], "left_semi").select(
                span_columns
            )
        )
    return reduce(DataFrame.unionByName, span_dfs)


def _find_candidate_pieces(
    fragments_df: DataFrame, length: int, stride: int, bucket_limit: int
) -> DataFrame:
    """Return pieces that share a bucket, flagging those in oversized buckets as ``crowded``."""
    fragments_df = fragments_df.selectExpr("*", "xxhash64(document, start) AS home")
    core_counts_df = store(
        fragments_df.select("bytes", "home").mapInArrow(
            partial(_count_pieces_by_core, length, stride),
            "home long, core long, pieces long",
        )
    )
    # Hot cores are already known to be oversized and need no exact count, so salt them to avoid skew.
    is_hot_key = F.col("core").isin(find_hot_keys(core_counts_df, "core", bucket_limit))
    is_oversized = is_hot_key | (F.col("size") > bucket_limit)
    candidate_cores_df = (
        core_counts_df.withColumn("salt", F.when(is_hot_key, F.col("home")))
        .withColumn("size", F.sum("pieces").over(Window.partitionBy("core", "salt")))
        .filter(is_hot_key | (F.col("size") > 1))
        .groupBy("home")
        .agg(
            F.collect_set("core").alias("shared"),
            F.collect_set(F.when(is_oversized, F.col("core"))).alias("crowded"),
        )
    )
    key_type = fragments_df.schema["document"].dataType.simpleString()
    return fragments_df.join(
        store(candidate_cores_df).hint("merge"), "home"
    ).mapInArrow(
        partial(_extract_pieces, length, stride),
        f"document {key_type}, start long, end long, core long, crowded boolean, bytes binary",
    )


def _count_pieces_by_core(length: int, stride: int, batches: Batches) -> Batches:
    """Count pieces per fragment and core."""
    for batch in slice_batches(batches):
        texts = pack_bytes(batch["bytes"].to_pylist())
        starts, _, cores = split_into_pieces(texts, length, stride)
        order = np.argsort(cores, kind="stable")
        row_indices = texts.owner(starts)[order]
        cores = cores[order]
        group_starts = np.flatnonzero(
            np.append(True, np.diff(cores) | np.diff(row_indices))
        )
        yield pa.record_batch(
            {
                "home": batch["home"].take(row_indices[group_starts]),
                "core": cores[group_starts],
                "pieces": np.diff(group_starts, append=len(cores)),
            }
        )


def _extract_pieces(length: int, stride: int, batches: Batches) -> Batches:
    """Extract the pieces whose cores are listed in ``shared``.

    Two copies of a piece are enough to detect duplicates in its bucket, so a task emits further
    copies with null ``bytes``, which marks the entire piece as a duplicate.
    """
    piece_counts: Counter[bytes] = Counter()
    columns = ["bytes", "document", "start", "shared", "crowded"]
    for batch in slice_batches(batch.select(columns) for batch in batches):
        texts = pack_bytes(batch["bytes"].to_pylist())
        starts, ends, cores = split_into_pieces(texts, length, stride)
        is_shared = np.isin(cores, batch["shared"].flatten().to_numpy())
        starts = starts[is_shared]
        ends = ends[is_shared]
        cores = cores[is_shared]
        if len(piece_counts) > _MAX_CACHED_PIECES:
            piece_counts.clear()
        content, pieces = texts.values.tobytes(), []
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            piece = content[start:end]
            piece_counts[piece] += 1
            pieces.append(piece if piece_counts[piece] <= 2 else None)
        row_indices = texts.owner(starts)
        shift = (batch["start"].to_numpy() - texts.starts)[row_indices]
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_indices),
                "start": starts + shift,
                "end": ends + shift,
                "core": cores,
                "crowded": np.isin(cores, batch["crowded"].flatten().to_numpy()),
                "bytes": pa.array(pieces, pa.binary()),
            }
        )


def _sort_buckets(length: int, batches: Batches) -> Batches:
    """Yield duplicate spans from pieces ordered by core. Identical pieces are sorted only once."""
    for batch in rebatch_by_key(batches, "core", _PIECES_PER_SORT):
        dict_encoded = batch["bytes"].dictionary_encode()
        distinct_pieces = pack_bytes(dict_encoded.dictionary.to_pylist())
        piece_indices = dict_encoded.indices.to_numpy()
        starts, ends = find_repeated_spans(
            distinct_pieces, np.bincount(piece_indices), length
        )
        span_offsets = np.searchsorted(starts, distinct_pieces.starts)
        span_counts = np.diff(span_offsets, append=len(starts))
        row_indices, span_indices = expand_ranges(
            span_offsets[piece_indices], span_counts[piece_indices]
        )
        shift = (batch["start"].to_numpy() - distinct_pieces.starts[piece_indices])[
            row_indices
        ]
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_indices),
                "start": starts[span_indices] + shift,
                "end": ends[span_indices] + shift,
            }
        )


def _remove_spans(batch: pa.RecordBatch) -> dict[str, list]:
    spans, kept_bytes = [], []
    for text, row_spans in zip(batch["text"].to_pylist(), batch["spans"], strict=True):
        packed = row_spans.values.to_numpy()
        starts, ends = (
            bounds.tolist() for bounds in merge_spans(packed >> 32, packed & 0xFFFFFFFF)
        )
        spans.append(list(zip(starts, ends, strict=True)))
        gaps = zip([0, *ends], [*starts, len(text)], strict=True)
        kept_bytes.append(b"".join(text[start:end] for start, end in gaps))
    return {"spans": spans, "kept_bytes": kept_bytes}
