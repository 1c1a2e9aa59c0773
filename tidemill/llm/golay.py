"""Blocking keys for fuzzy matching of 64-bit fingerprints, using the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its *nearest*. Its *nearby*
codewords are the nearest codewords of the word and its 23 one-bit neighbours; there are either one
or six. For two words at distance 1, each one's nearest codeword is a nearby codeword of the other.
Two words at distance 2 share the nearest codeword of an intermediate word.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then by
the pigeonhole principle either

* one segment is equal and another differs in at most two bits, so the fingerprints share a key
  made of the first and a nearby codeword of the second; or
* two segments differ in one bit each and the third in at most two, so they share a key of three
  nearby codewords that includes at least one nearest codeword of each fingerprint.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks of its nearby codewords, nearest first, padded with -1."""
    bits = 1 << np.arange(_LENGTH)
    errors = np.array(
        [sum(subset) for count in range(4) for subset in combinations(bits, count)]
    )
    nearest_masks = np.empty_like(errors)
    nearest_masks[_compute_syndromes(errors)] = errors
    neighbour_masks = (
        bits ^ nearest_masks[_compute_syndromes(nearest_masks[:, None] ^ bits)]
    )
    table = np.full((len(nearest_masks), _MAX_NEARBY_CODEWORDS), -1)
    for row, nearest, neighbours in zip(table, nearest_masks, neighbour_masks):
        nearby = list(dict.fromkeys([nearest, *neighbours]))
        row[: len(nearby)] = nearby
    return table


_CORRECTION_TABLE = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return six codeword indices per word, nearest first, and a mask of the valid entries."""
    corrections = _CORRECTION_TABLE[_compute_syndromes(words)]
    return (words[:, None] ^ corrections) >> _CHECK_BITS, corrections >= 0


def compute_blocking_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of blocking keys and fingerprints, about 100 keys per fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices, is_valid = zip(*map(nearby_codewords, segments))

    choices = np.indices((_MAX_NEARBY_CODEWORDS,) * 3).reshape(3, -1)
    a, b, c = choices[:, (choices == 0).any(axis=0)]
    keys = [
        (indices[0][:, a] << _INDEX_BITS | indices[1][:, b]) << _INDEX_BITS
        | indices[2][:, c]
    ]
    key_masks = [is_valid[0][:, a] & is_valid[1][:, b] & is_valid[2][:, c]]
    for key_type, (exact_idx, fuzzy_idx) in enumerate(
        permutations(range(3), 2), start=1
    ):
        prefix = key_type << 2 * _INDEX_BITS | segments[exact_idx][:, None]
        keys.append(prefix << _INDEX_BITS | indices[fuzzy_idx])
        key_masks.append(is_valid[fuzzy_idx])
    valid_mask = np.hstack(key_masks)
    return np.hstack(keys)[valid_mask], np.repeat(fingerprints, valid_mask.sum(axis=1))
