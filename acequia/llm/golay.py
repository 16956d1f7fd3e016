"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Two words at distance 2 or less
are both within distance 1 of an intermediate word, and so within distance 4 of that word's codeword. Listing the
codewords within distance 4, of which there are either one or six, therefore gives the two words a shared key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
CHECK_BITS = WORD_BITS - INDEX_BITS
GENERATOR_POLYNOMIAL = 0b110001110101
MAX_BIT_ERRORS = 2
MAX_CODEWORDS = 6


def enumerate_bit_masks(num_bits: int, max_weight: int) -> list[int]:
    """Return every ``num_bits``-bit mask with at most ``max_weight`` bits set."""
    return [
        sum(1 << bit for bit in positions)
        for weight in range(max_weight + 1)
        for positions in combinations(range(num_bits), weight)
    ]


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    error_patterns = np.array(enumerate_bit_masks(WORD_BITS, 4), np.int32)
    syndromes = compute_syndromes(error_patterns)
    order = np.argsort(syndromes, kind="stable")
    return np.repeat(
        error_patterns[order], MAX_CODEWORDS // np.bincount(syndromes)[syndromes[order]]
    ).reshape(-1, MAX_CODEWORDS)


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the six codewords within Hamming distance 4 of each word.

    If only one codeword is that close, its index is repeated six times.
    """
    return (words[:, None] ^ _SYNDROME_TABLE[compute_syndromes(words)]) >> CHECK_BITS
