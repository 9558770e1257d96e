"""Brute-force Python reference implementations of the operators, favouring clarity over speed."""

import re
from collections import Counter
from itertools import combinations, groupby

import xxhash

_ALPHANUMERIC = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def encode_text(text: str | None) -> bytes:
    return (text or "").encode()


def find_true_runs(flags) -> list[tuple[int, int]]:
    runs, start = [], 0
    for flag, group in groupby(flags):
        end = start + len(list(group))
        if flag:
            runs.append((start, end))
        start = end
    return runs


def remove_repeated_spans(texts, min_length: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    texts = [encode_text(text) for text in texts]
    span_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if span_counts[text[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        remaining = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append((find_true_runs(removal_mask), remaining))
    return results


def find_overlaps(
    texts, benchmark_items, ngram_size: int = 10
) -> list[tuple[int, int, list, list]]:
    """Return each text's word count, matched word count, matched spans and benchmark item IDs."""
    ngram_index: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        words = _ALPHANUMERIC.findall(encode_text(text).lower())
        for i in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            ngram_index.setdefault(tuple(words[i : i + ngram_size]), set()).add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for text in texts:
        words = _ALPHANUMERIC.findall(encode_text(text).lower())
        match_mask = [False] * len(words)
        matched_ids = set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + size])):
                    match_mask[i : i + size] = [True] * size
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                sum(match_mask),
                find_true_runs(match_mask),
                sorted(matched_ids - {None}),
            )
        )
    return results


def fingerprint(text: str | None) -> int:
    """Return the text's SimHash as an unsigned integer."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", encode_text(text).lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = (
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    )
    return int("0" + "".join(bits), 2)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def group_near_duplicates(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Cluster fingerprints by Hamming distance and map each ID to its cluster's smallest ID."""
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, similar_pairs)
