"""Blocking keys from the binary Golay code: fingerprints within Hamming distance 3 share a key.

The code is perfect: every 23-bit word lies within three bits of exactly one of 4096 codewords, and
*decodes* to that codeword's 12-bit index. A word on the boundary of its Hamming sphere is adjacent
to five other spheres, so a word and its 23 neighbours decode to either one index or six. This gives
two tolerance levels:

* Words up to two bits apart have a common neighbour, so their index sets intersect.
* Of two words one bit apart, one has even weight. Only that one needs its neighbours' indices.
"""

import numpy as np

from pursewatch.llm.arrays import expand_ranges
from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

MAX_DISTANCE = 3

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12

# Fingerprint segments as (bit offset, width): two 23-bit words and the remaining bits split in two.
SEGMENTS = ((0, 23), (23, 23), (46, 9), (55, 9))

# Bit errors tolerated per segment by each key family; a segment with tolerance 3 is omitted from
# the key. Any combination of three errors is covered by at least one family. An index alone would
# put 1/4096 of the corpus in each bucket, so every key has at least 30 bits.
KEY_FAMILIES = (
    (0, 2, 3, 3),
    (2, 0, 3, 3),
    (1, 3, 0, 0),
    (3, 1, 0, 0),
    (1, 1, 0, 3),
    (1, 1, 3, 0),
)


class GolayKeys:
    """Generates blocking keys for fingerprints from precomputed syndrome tables."""

    def __init__(self):
        flip_masks = np.append(0, 1 << np.arange(_WORD_BITS))
        error_patterns = np.unique(
            np.bitwise_or.outer(np.bitwise_or.outer(flip_masks, flip_masks), flip_masks)
        )
        syndrome_table = np.zeros(1 << _CHECK_BITS, np.int64)
        syndrome_table[_compute_syndromes(error_patterns)] = error_patterns
        # Per syndrome: XOR masks mapping a word to its own codeword first, then to its neighbours'.
        correction_masks = (
            flip_masks
            ^ syndrome_table[_compute_syndromes(syndrome_table[:, None] ^ flip_masks)]
        )
        corrections = [list(dict.fromkeys(row)) for row in correction_masks.tolist()]
        self._counts = np.array([len(row) for row in corrections])
        self._firsts = np.cumsum(self._counts) - self._counts
        self._corrections = np.concatenate(corrections)

    def indices(
        self, words: np.ndarray, tolerance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return positions in ``words`` and their codeword indices, for a tolerance of 1 or 2."""
        syndromes = _compute_syndromes(words)
        counts = self._counts[syndromes]
        if tolerance == 1:
            counts = np.where(np.bitwise_count(words) & 1, 1, counts)
        positions, correction_indices = expand_ranges(self._firsts[syndromes], counts)
        return (
            positions,
            (words[positions] ^ self._corrections[correction_indices]) >> _CHECK_BITS,
        )

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprints and keys, averaging 37 keys per fingerprint."""
        all_fingerprints, all_keys = [], []
        for family, tolerances in enumerate(KEY_FAMILIES):
            key_fingerprints = fingerprints
            keys = np.zeros_like(fingerprints)
            for (bit_offset, width), tolerance in zip(
                SEGMENTS, tolerances, strict=True
            ):
                segment = key_fingerprints >> bit_offset & (1 << width) - 1
                if tolerance == 0:
                    keys = keys << width | segment
                elif tolerance < MAX_DISTANCE:
                    positions, indices = self.indices(segment, tolerance)
                    key_fingerprints = key_fingerprints[positions]
                    keys = keys[positions] << _INDEX_BITS | indices
            all_fingerprints.append(key_fingerprints)
            all_keys.append(keys * len(KEY_FAMILIES) + family)
        return np.concatenate(all_fingerprints), np.concatenate(all_keys)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words
