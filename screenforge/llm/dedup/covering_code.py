"""Anchor points for 64-bit fingerprints, built from the direct sum of two binary Golay codes.

The Golay code is perfect: every 23-bit word lies within three bits of exactly one of its 4,096
codewords. An anchor consists of one codeword for each of a fingerprint's two lowest 23-bit blocks, so
there are 2**24 anchors and each fingerprint has a unique nearest one, its *home anchor*. If two
fingerprints have Hamming distance ``d``, the home anchor of one is within the covering radius plus ``d``
of the other, with the extra ``d`` bits split across both blocks. See Afrati et al., "Anchor-Points
Algorithms for Hamming and Edit Distances Using MapReduce", ICDT 2014.

The top 18 bits are only checked when comparing pairs. Encoding them too would quadruple the replication.
"""

import numpy as np

from screenforge.llm.kernels import expand_ranges

BLOCK_BITS = 23
MESSAGE_BITS = 12
COVERING_RADIUS = 3
N_ANCHORS = 1 << 2 * MESSAGE_BITS

_PARITY_BITS = BLOCK_BITS - MESSAGE_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


class AnchorCode:
    """Maps fingerprints to anchors for a Hamming distance threshold of ``max_distance``."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        messages = np.arange(1 << MESSAGE_BITS, dtype=np.int32)
        remainders = messages << _PARITY_BITS
        for shift in reversed(range(MESSAGE_BITS)):
            remainders ^= (remainders >> (shift + _PARITY_BITS) & 1) * (
                _GENERATOR_POLYNOMIAL << shift
            )
        self._check_bits = remainders

        # The code is linear, so a word's differences from nearby codewords depend only on its syndrome.
        # For each distance beyond the covering radius, index them by syndrome as XOR masks on the message.
        syndromes = np.arange(1 << _PARITY_BITS, dtype=np.int32)[:, None]
        distances = np.bitwise_count(messages) + np.bitwise_count(
            syndromes ^ remainders
        )
        excesses = np.maximum(distances, COVERING_RADIUS) - COVERING_RADIUS
        self._shells = []
        for excess in range(max_distance + 1):
            syndrome_idx, xor_masks = np.nonzero(excesses == excess)
            offsets = np.searchsorted(syndrome_idx, np.arange(len(syndromes) + 1))
            self._shells.append((offsets, xor_masks.astype(np.int16)))

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the unique anchor within the covering radius of each fingerprint."""
        return self._anchors_at(fingerprints, 0, 0)[1]

    def in_reach(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all anchors within the covering radius plus ``max_distance``, as (row, anchor) arrays."""
        matches = [
            self._anchors_at(fingerprints, first_excess, second_excess)
            for first_excess in range(self.max_distance + 1)
            for second_excess in range(self.max_distance + 1 - first_excess)
        ]
        return tuple(map(np.concatenate, zip(*matches)))

    def _anchors_at(
        self, fingerprints: np.ndarray, first_excess: int, second_excess: int
    ):
        rows, first_codewords = self._codewords_at(fingerprints, first_excess)
        first_idx, second_codewords = self._codewords_at(
            fingerprints[rows] >> BLOCK_BITS, second_excess
        )
        return rows[first_idx], (
            first_codewords[first_idx] << MESSAGE_BITS | second_codewords
        ).astype(np.int32)

    def _codewords_at(
        self, words: np.ndarray, excess: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the codewords that lie ``excess`` bits beyond the covering radius of each word's low block."""
        messages = words >> _PARITY_BITS & (1 << MESSAGE_BITS) - 1
        syndromes = self._check_bits[messages] ^ (words & (1 << _PARITY_BITS) - 1)
        offsets, xor_masks = self._shells[excess]
        rows, mask_idx = expand_ranges(offsets[syndromes], offsets[syndromes + 1])
        return rows, messages[rows] ^ xor_masks[mask_idx]
