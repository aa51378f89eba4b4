"""Fuzzy hashing with the binary Golay code, which maps 23 bits to the 12-bit index of a codeword.

The code is perfect: every word is within Hamming distance 3 of exactly one codeword. So any word
within distance ``r`` of a query word decodes to one of the few codewords within ``3 + r`` of the
query: at most 6 for ``r = 1`` and 22 for ``r = 2``.
"""

from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS, COVERING_RADIUS = 23, 11, 3
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


class NearbyCodewords:
    """Finds the nearest codeword of every word within Hamming distance ``radius`` of a query."""

    def __init__(self, radius: int):
        bits = [1 << position for position in range(WORD_BITS)]
        weights = range(COVERING_RADIUS + radius + 1)
        errors = np.array(
            [sum(flips) for weight in weights for flips in combinations(bits, weight)]
        )
        by_syndrome: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
        for error, syndrome in zip(errors.tolist(), syndromes(errors).tolist()):
            by_syndrome[syndrome].append(error)
        width = max(map(len, by_syndrome))
        self._errors = np.array(
            [row + row[:1] * (width - len(row)) for row in by_syndrome]
        )

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Return a row of codeword indices per word. The nearest comes first and pads the row."""
        return (words[:, None] ^ self._errors[syndromes(words)]) >> CHECK_BITS
