"""Task-local repeated substring detection: split texts into pieces and sort their suffixes.

A *window* is a substring of the minimum repeat length. A *piece* is a run of consecutive windows
that share a *minimizer*, a long q-gram contained in all of them. A window's minimizer depends only
on its own bytes, so identical windows always belong to pieces with the same minimizer.
"""

import numpy as np

from pursewatch.llm.arrays import GOLDEN_RATIO_64, PackedTexts, expand_ranges, find_runs
from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

# Number of bytes that fit in a uint64, which is also the depth of the initial sort.
GRAM_BYTES = 8


def split_into_pieces(
    texts: PackedTexts, length: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end and minimizer hash of each piece of up to ``stride`` windows.

    Each window belongs to exactly one piece. Its minimizer starts at the offset of its
    lowest-hashing gram, modulo ``stride``, and rarely changes as the window slides (Groot Koerkamp
    and Pibiri's mod-minimizer, WABI 2024).
    """
    grams = _encode_grams(texts)
    min_hashes = grams * np.uint64(GOLDEN_RATIO_64)
    min_hashes &= np.uint64(0xFFFFFFFF << 32)
    min_hashes |= np.arange(len(grams), dtype=np.uint64)
    span = 1
    width = (length - GRAM_BYTES + 1) // stride * stride
    while span < width:
        step = min(span, width - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    _, windows = expand_ranges(
        texts.starts, np.maximum(texts.ends - texts.starts - length + 1, 0)
    )
    min_positions = min_hashes[windows].astype(np.int32)
    anchors = (
        min_positions - (min_positions - windows.astype(np.int32)) // stride * stride
    )
    first_indices = np.flatnonzero(np.diff(anchors, prepend=np.int32(-1)))
    starts = windows[first_indices]
    ends = starts + np.diff(first_indices, append=len(windows)) + length - 1

    anchors = anchors[first_indices].astype(np.intp)
    last_gram_offset = length - stride + 1 - GRAM_BYTES
    hashes = np.zeros(len(anchors), np.uint64)
    for offset in [*range(0, last_gram_offset, GRAM_BYTES), last_gram_offset]:
        hashes = (hashes ^ (hashes >> 29) ^ grams[anchors + offset]) * np.uint64(
            GOLDEN_RATIO_64
        )
    return starts, ends, hashes.view(np.int64)


def refine_buckets(texts: PackedTexts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``length`` bytes using bucket-pointer refinement.

    Returns the positions and bucket pointers of suffixes with at least ``length`` bytes. A pointer
    is the last index of the suffix's bucket in the suffix array (Schuermann and Stoye, 2007).

    Suffixes are initially bucketed by their first gram. Each pass sorts the members of all
    unresolved buckets by the pointer of the suffix a fixed offset later. That pointer was itself
    refined by the previous pass, so the sorted depth doubles each time.
    """
    remaining = np.repeat(texts.ends, texts.ends - texts.starts + 1)
    remaining -= np.arange(len(remaining))
    suffixes = np.flatnonzero(remaining >= GRAM_BYTES)
    pointers = np.full(len(remaining), len(suffixes) - 1)
    keys = _encode_grams(texts)[suffixes]
    depth = GRAM_BYTES
    while len(suffixes):
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        previous = pointers[suffixes]
        (old_tails, old_sizes), (tails, sizes) = _find_buckets(previous), _find_buckets(
            keys
        )
        pointers[suffixes] = (
            previous - np.repeat(old_tails, old_sizes) + np.repeat(tails, sizes)
        )
        if depth == length:
            break
        offset = min(depth, length - depth)
        depth += offset
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        suffixes = suffixes[remaining[suffixes] >= depth]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
    windows = np.flatnonzero(remaining >= length)
    return windows, pointers[windows]


def find_repeated_spans(
    texts: PackedTexts, counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans covered by runs of repeated windows, given each text's occurrence ``counts``."""
    windows, pointers = refine_buckets(texts, length)
    weights = np.repeat(counts, np.maximum(texts.ends - texts.starts - length + 1, 0))
    is_repeated = np.zeros(len(texts.values), bool)
    is_repeated[windows] = np.bincount(pointers, weights)[pointers] > 1
    starts, ends = find_runs(is_repeated)
    return starts, ends + length - 1


def _encode_grams(texts: PackedTexts) -> np.ndarray:
    """Encode the eight bytes at each position as an integer that preserves lexicographic order."""
    num_grams = len(texts.values) - GRAM_BYTES + 1
    return np.ndarray(num_grams, ">u8", texts.values, strides=1).astype(np.uint64)


def _find_buckets(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the last index and the size of each run of equal values."""
    tails = np.flatnonzero(np.append(sorted_keys[1:] != sorted_keys[:-1], True))
    return tails, np.diff(tails, prepend=-1)
