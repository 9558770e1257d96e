"""NumPy helpers for processing a batch of texts as one flat array."""

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

SPACE = 0x20

# 2**64 divided by the golden ratio. It is odd, so it has an inverse modulo 2**64.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Approximate chunk size for long texts, which bounds the size of intermediate arrays.
STRETCH = 128 << 10


@dataclass(frozen=True)
class PackedTexts:
    """Concatenated texts, each followed by a space; ``starts`` and ``ends`` index ``values``."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, "right") - 1


def pack_bytes(texts: Sequence[bytes]) -> PackedTexts:
    """Pack texts as bytes, padded with spaces so an 8-byte read from any text stays in bounds."""
    return _build_packed_texts(
        np.frombuffer(b" ".join([*texts, b" " * 7]), np.uint8), texts
    )


def pack_letters(texts: Sequence[str]) -> PackedTexts:
    """Pack texts as lowercase code points, replacing all but letters and marks with spaces."""
    code_points = np.frombuffer(
        " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    char_map = np.full(len(counts), SPACE, np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    return _build_packed_texts(char_map[code_points], texts)


def iter_chunk_spans(
    text: str | bytes, extension_pattern: re.Pattern, size: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield consecutive spans of ``size``, each extended by a match of ``extension_pattern``.

    ``extension_pattern`` must allow a zero-length match. Empty text yields one empty span.
    """
    end = 0
    while True:
        start = end
        end = extension_pattern.match(text, end + (size or STRETCH)).end()
        yield start, end
        if end == len(text):
            return


def batch_text_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield columnar batches of about two chunks each, sized by the text in the first field."""
    batch, size = [], 0
    for row in rows:
        if size >= 2 * STRETCH:
            yield list(zip(*batch, strict=True))
            batch, size = [], 0
        batch.append(row)
        size += len(row[0])
    if batch:
        yield list(zip(*batch, strict=True))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each start into ``counts`` consecutive integers; return range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


class SpanHasher:
    """Compute a 64-bit hash of any array span in constant time using polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            _modular_powers(GOLDEN_RATIO_64, len(values)) * values, out=self._sums[1:]
        )
        self._undo = _modular_powers(pow(GOLDEN_RATIO_64, -1, 1 << 64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        return ((hashes ^ (hashes >> 32)) * np.uint64(GOLDEN_RATIO_64)).view(np.int64)


class HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter that quickly rejects most non-members."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._ordered = sorted_hashes
        bits = min(len(sorted_hashes).bit_length() + 5, 24)
        self._shift = 64 - bits
        self._flags = np.zeros(1 << bits, bool)
        self._flags[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``hashes`` and into the set for every matching pair."""
        candidates = np.flatnonzero(self._flags[hashes >> self._shift])
        starts = np.searchsorted(self._ordered, hashes[candidates], "left")
        ends = np.searchsorted(self._ordered, hashes[candidates], "right")
        candidate_indices, set_indices = expand_ranges(starts, ends - starts)
        return candidates[candidate_indices], set_indices


def _build_packed_texts(values: np.ndarray, texts: Sequence) -> PackedTexts:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    return PackedTexts(values, ends - lengths, ends)


def _modular_powers(base: int, count: int) -> np.ndarray:
    """Return ``count`` consecutive powers of ``base`` modulo 2**64, from a fixed first exponent."""
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    high_powers = np.cumprod(np.full(count // 1024 + 1, low_powers[-1]))
    return np.multiply.outer(high_powers, low_powers).ravel()[:count]
