"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh 2000).

The code has 4,096 codewords of 23 bits, and every 23-bit word is within Hamming distance 3 of
exactly one. Decoding therefore acts as a 12-bit hash that tolerates most small changes. Decoding a
word together with its 23 neighbours yields one or six indices. Two words within Hamming distance 2
share a neighbour, so they always share an index.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101

_MAX_INDICES = 6


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices that each word and its neighbours decode to, padded with -1."""
    corrections = _CORRECTIONS[_syndromes(words)]
    return np.where(corrections < 0, -1, corrections ^ (words >> _CHECK_BITS)[:, None])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial (0 for codewords)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> _CHECK_BITS + shift & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's top 12 bits into its nearby indices."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors = errors[np.argsort(_syndromes(errors))]
    neighbour_masks = np.array([0, *bit_masks])
    corrections = (
        neighbour_masks ^ errors[_syndromes(errors[:, None] ^ neighbour_masks)]
    ) >> _CHECK_BITS
    rows = (sorted(set(row)) for row in corrections.tolist())
    return np.array([row + [-1] * (_MAX_INDICES - len(row)) for row in rows], np.int16)


_CORRECTIONS = _build_correction_table()
