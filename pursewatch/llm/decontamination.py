"""Detect and remove corpus passages that also occur in a benchmark.

The hashes of the benchmark's word windows (n-grams) are broadcast. Every document window is looked
up by hash, and each match is verified word for word. A benchmark within the broadcast limit needs
one scan and no shuffle. A larger one is split into blocks of that size, with one scan per block.

Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    SPACE,
    HashSet,
    SpanHasher,
    batch_text_rows,
    merge_spans,
    pack_bytes,
    expand_ranges,
    find_runs,
    iter_chunk_spans,
)
from pursewatch.llm.batches import with_batch_columns, broadcast, slice_batches
from pursewatch.llm.frames import (
    DOCUMENT_KEY_EXPR,
    TEXT_BYTES_EXPR,
    join_on_document_key,
    store,
    temp_column_name,
)
from pursewatch.primitives.ranking import rank_all
from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

WINDOW_WORDS = 10

# Benchmark text per block. The index adds 24 bytes per word, plus at most 16 MB for its flags.
BLOCK_BYTES = 16 << 20

_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()
_WORD_BOUNDARY_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]*[^0-9A-Za-z\x80-\xff]*")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    The new columns are ``n_words``; ``n_hit``, the number of words covered by a matching window;
    ``spans``, the merged matches as half-open word ranges; the sorted ``item_ids`` of the matching
    windows; and ``clean_text``, the text with the spans removed, or null if there are no matches.

    Null and empty texts have no words, in either table. Rows with the same ``item_id`` count as one
    item. An item with a null id still matches but is omitted from ``item_ids``. Each row of
    ``docs`` is processed independently.
    """
    column = temp_column_name()
    overlaps_df = _with_overlap(docs, column, benchmark, window_words, block_bytes)
    field_names = overlaps_df.schema[column].dataType.names
    return overlaps_df.drop(*field_names).select("*", f"{column}.*").drop(column)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop contaminated 'documents', or remove only the matching 'spans' from ``text``.

    All other rows and columns are unchanged, including null texts.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'.")
    column = temp_column_name()
    overlaps_df = _with_overlap(docs, column, benchmark, window_words, block_bytes)
    if remove == "documents":
        return overlaps_df.filter(f"{column}.n_hit = 0").drop(column)
    return overlaps_df.withColumn(
        "text", F.coalesce(f"{column}.clean_text", "text")
    ).drop(column)


def _with_overlap(
    docs: DataFrame,
    column: str,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Add the overlap as a struct column. The final scan merges in matches from earlier blocks."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_fields = (
        f"spans: array<struct<start: int, end: int>>, item_ids: array<{id_type}>"
    )
    schema = f"{column} struct<n_words: long, n_hit: long, {match_fields}, clean_text: string>"
    no_matches_expr = f"CAST(NULL AS array<struct<{match_fields}>>)"

    def scan_block(
        df: DataFrame, block: DataFrame, prior_matches_expr: str
    ) -> tuple[DataFrame, Broadcast]:
        index = broadcast(
            docs.sparkSession, _WindowIndex(block.toArrow(), window_words)
        )
        inputs = {"text": TEXT_BYTES_EXPR, "earlier": prior_matches_expr}
        return (
            with_batch_columns(df, inputs, partial(_scan_batch, index, column), schema),
            index,
        )

    *blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if not blocks:
        return scan_block(docs, last_block, no_matches_expr)[0]
    match_dfs = []
    for block in blocks:
        scanned_df, index = scan_block(docs, block, no_matches_expr)
        matches_df = scanned_df.filter(f"{column}.n_hit > 0").selectExpr(
            f"{DOCUMENT_KEY_EXPR} AS document",
            f"struct({column}.spans, {column}.item_ids) AS found",
        )
        match_dfs.append(store(matches_df))
        index.destroy()
    all_matches_df = reduce(DataFrame.unionByName, match_dfs)
    prior_matches_df = all_matches_df.groupBy("document").agg(
        F.collect_set("found").alias(column)
    )
    return scan_block(join_on_document_key(docs, prior_matches_df), last_block, column)[
        0
    ]


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark by measured size into blocks of at most ``block_bytes`` plus one item."""
    items_df = benchmark.selectExpr(f"{TEXT_BYTES_EXPR} AS text", "item_id")
    sized_df = items_df.selectExpr(
        "*", "length(text) + coalesce(length(item_id), 0) + 8 AS size"
    )
    total_bytes = sized_df.selectExpr("coalesce(sum(size), 0)").first()[0]
    if total_bytes <= block_bytes:
        return [items_df]
    order_by = [F.xxhash64("text"), "item_id", "text"]
    ranked_df = rank_all(sized_df.distinct(), order_by, running=["size"])
    blocks_df = store(
        ranked_df.selectExpr(
            "text", "item_id", f"running_size DIV {block_bytes} AS block"
        )
    )
    block_ids = [row.block for row in blocks_df.select("block").distinct().collect()]
    return [
        blocks_df.filter(f"block = {block_id}").drop("block")
        for block_id in sorted(block_ids)
    ]


class _TokenisedTexts:
    """Normalised words of a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[bytes]):
        self.packed = pack_bytes(
            [text.translate(_NORMALISATION_TABLE) for text in texts]
        )
        self.starts, self.ends = find_runs(self.packed.values != SPACE)
        self.firsts = np.searchsorted(self.starts, self.packed.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))

    @cached_property
    def hash(self) -> SpanHasher:
        """Hasher for word spans. Words up to 16 bytes are read as two integers, one per end."""
        values = self.packed.values
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(values) - 7, ">u8", values, strides=1)
        unused_bits = 8 * np.maximum(8 - lengths, 0).astype(np.uint64)
        word_hashes = lengths.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        for offsets in (self.starts, np.maximum(self.ends - 8, self.starts)):
            word_hashes = (
                word_hashes ^ uint64_view[offsets] >> unused_bits
            ) * np.uint64(GOLDEN_RATIO_64)
            word_hashes ^= word_hashes >> 32
        for i in np.flatnonzero(lengths > 16).tolist():
            word_hashes[i] = xxhash.xxh64_intdigest(
                values[self.starts[i] : self.ends[i]]
            )
        return SpanHasher(word_hashes)


class _WindowIndex:
    """Index of the distinct windows in a benchmark block: their hashes, byte offsets and items.

    A window shared by many items, such as a prompt template, is verified once per occurrence.
    """

    def __init__(self, items: pa.Table, window_words: int):
        self.window_words = window_words
        self._item_ids = items["item_id"].combine_chunks()
        self._text = bytearray()
        self._lengths: set[int] = set()
        hashes = [np.empty(0, np.int64)]
        entries = [np.empty((0, 3), np.int32)]
        item_offset = 0
        for batch in slice_batches(items.to_batches()):
            words = _TokenisedTexts(batch["text"].to_pylist())
            lengths = np.clip(words.counts, 1, window_words)
            item_indices, starts = expand_ranges(
                words.firsts, words.counts - lengths + 1
            )
            ends = starts + lengths[item_indices]
            hashes.append(words.hash(starts, ends))
            batch_entries = np.column_stack(
                [item_indices, words.starts[starts], words.ends[ends - 1]]
            )
            entries.append(
                (
                    batch_entries + (item_offset, len(self._text), len(self._text))
                ).astype("i4")
            )
            self._lengths.update(lengths[words.counts > 0].tolist())
            self._text += words.packed.values.tobytes()
            item_offset += len(batch)
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        hashes = hashes[order]
        entries = np.concatenate(entries)[order]
        is_new = np.ones(len(hashes), bool)
        for i in np.flatnonzero(hashes[1:] == hashes[:-1]):
            is_new[i + 1] = self._read(*entries[i, 1:]) != self._read(
                *entries[i + 1, 1:]
            )
        self._hashes = HashSet(hashes[is_new])
        self._bounds = entries[is_new, 1:]
        self._items = entries[:, 0].copy()
        self._item_offsets = np.append(np.flatnonzero(is_new), len(is_new)).astype("i4")

    def occurrences(
        self, words: _TokenisedTexts
    ) -> Iterator[tuple[int, tuple[int, int], int]]:
        """Yield the text index, word span and window id of each verified match."""
        text = words.packed.values.tobytes()
        for length in self._lengths:
            text_indices, starts = expand_ranges(
                words.firsts, np.maximum(words.counts - length + 1, 0)
            )
            positions, window_ids = self._hashes.find(
                words.hash(starts, starts + length)
            )
            text_indices = text_indices[positions]
            starts = starts[positions]
            word_offsets = starts - words.firsts[text_indices]
            bounds = words.starts[starts], words.ends[starts + length - 1]
            candidates = np.column_stack(
                [
                    text_indices,
                    word_offsets,
                    window_ids,
                    *bounds,
                    self._bounds[window_ids],
                ]
            )
            for (
                text_index,
                word_offset,
                window_id,
                start,
                end,
                item_start,
                item_end,
            ) in candidates.tolist():
                if text[start:end].split() == self._read(item_start, item_end):
                    yield text_index, (word_offset, word_offset + length), window_id

    def item_ids(self, window_ids: Collection[int]) -> set:
        """Return the ids of the items that contain any of the given windows."""
        if not window_ids:
            return set()
        offsets = self._item_offsets
        item_indices = [
            self._items[offsets[window_id] : offsets[window_id + 1]]
            for window_id in window_ids
        ]
        return set(
            self._item_ids.take(np.unique(np.concatenate(item_indices))).to_pylist()
        )

    def _read(self, start: int, end: int) -> list[bytearray]:
        return self._text[start:end].split()


def _scan_batch(
    index: Broadcast, column: str, batch: pa.RecordBatch
) -> dict[str, list[dict]]:
    texts, overlaps = batch["text"].to_pylist(), []
    rows = zip(
        texts,
        _find_matches(index.value, texts),
        batch["earlier"].to_pylist(),
        strict=True,
    )
    for text, matches, prior_matches in rows:
        item_ids = index.value.item_ids(matches.windows)
        for block_matches in prior_matches or ():
            matches.spans += (
                (span["start"], span["end"]) for span in block_matches["spans"]
            )
            item_ids.update(block_matches["item_ids"])
        overlap = {"n_words": matches.n_words, "n_hit": 0, "spans": [], "item_ids": []}
        if matches.spans:
            starts, ends = merge_spans(*np.array(matches.spans).T)
            overlap |= {
                "n_hit": (ends - starts).sum(),
                "spans": list(zip(starts.tolist(), ends.tolist(), strict=True)),
                "item_ids": sorted(item_ids - {None}),
                "clean_text": _remove_spans(text, starts, ends).decode(
                    errors="replace"
                ),
            }
        overlaps.append(overlap)
    return {column: overlaps}


class _TextMatches:
    """Running word count, matched window ids and matched word spans for one text."""

    def __init__(self):
        self.n_words = 0
        self.spans = []
        self.windows = set()

    def add(self, start: int, end: int, window_id: int) -> None:
        if self.spans and self.spans[-1][0] <= start <= self.spans[-1][1] <= end:
            start, _ = self.spans.pop()
        self.spans.append((start, end))
        self.windows.add(window_id)


def _find_matches(index: _WindowIndex, texts: Sequence[bytes]) -> list[_TextMatches]:
    """Search each text in overlapping chunks, so windows that cross a chunk boundary are found."""
    overlap_pattern = re.compile(
        b"(?:%b){%d}" % (_WORD_BOUNDARY_PATTERN.pattern, index.window_words - 1)
    )
    results = [_TextMatches() for _ in texts]
    chunks = (
        (text[start : overlap_pattern.match(text, end).end()], end - start, matches)
        for text, matches in zip(texts, results, strict=True)
        for start, end in iter_chunk_spans(text, _WORD_BOUNDARY_PATTERN)
    )
    for chunk_texts, chunk_sizes, text_matches in batch_text_rows(chunks):
        words = _TokenisedTexts(chunk_texts)
        word_offsets = []
        word_counts = (
            np.searchsorted(words.starts, words.packed.starts + chunk_sizes)
            - words.firsts
        )
        for matches, count in zip(text_matches, word_counts.tolist(), strict=True):
            word_offsets.append(matches.n_words)
            matches.n_words += count
        for i, (start, end), window_id in index.occurrences(words):
            text_matches[i].add(
                word_offsets[i] + start, word_offsets[i] + end, window_id
            )
    return results


def _remove_spans(text: bytes, span_starts: np.ndarray, span_ends: np.ndarray) -> bytes:
    """Remove the given word spans from ``text``. The spans must be sorted and disjoint."""
    byte_starts, byte_ends, word_offset = [], [], 0
    for start, end in iter_chunk_spans(text, _WORD_BOUNDARY_PATTERN):
        words = _TokenisedTexts([text[start:end]])
        word_range = word_offset, word_offset + len(words.starts)
        starts_in_chunk = span_starts[slice(*np.searchsorted(span_starts, word_range))]
        ends_in_chunk = span_ends[
            slice(*np.searchsorted(span_ends, word_range, "right"))
        ]
        byte_starts += (start + words.starts[starts_in_chunk - word_offset]).tolist()
        byte_ends += (start + words.ends[ends_in_chunk - word_offset - 1]).tolist()
        word_offset += len(words.starts)
    retained_ranges = zip([0, *byte_ends], [*byte_starts, len(text)], strict=True)
    return b"".join(text[start:end] for start, end in retained_ranges)
