"""Match probe fingerprints against the fingerprints indexed at the same anchor.

The number of anchors is fixed, so with billions of documents each anchor indexes thousands of fingerprints.
To limit comparisons, the 64 bits are split into ``max_distance + 1`` interleaved bands. Fingerprints within
the threshold must agree on at least one band, so at a large anchor only those sharing a band are compared.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from screenforge.llm.kernels import expand_ranges

# Up to this many fingerprints per anchor, brute-force comparison is cheaper than band lookups.
_SMALL_GROUP_SIZE = 32
_PAIRS_PER_BATCH = 1 << 20
_ANCHOR_MULTIPLIER = 0x2545F4914F6CDD1D


class _Directory(NamedTuple):
    """An index of fingerprints, sorted by a hash of their anchor and the bits selected by ``mask``."""

    mask: int
    keys: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def of(
        cls, anchors: np.ndarray, fingerprints: np.ndarray, mask: int
    ) -> "_Directory":
        keys = _compute_join_keys(anchors, fingerprints, mask)
        order = np.argsort(keys)
        return cls(mask, keys[order], fingerprints[order])

    def ranges(self, anchors: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the entries matching each probe's join key."""
        keys = _compute_join_keys(anchors, probes, self.mask)
        return np.stack(
            [np.searchsorted(self.keys, keys, side) for side in ("left", "right")]
        )

    def meetings(
        self, probes: np.ndarray, ranges: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each probe with every entry in its range, yielding the pairs in bounded batches."""
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(_range_sizes(ranges)) // _PAIRS_PER_BATCH))
            + 1
        )
        for batch_probes, batch_ranges in zip(
            np.split(probes, split_points), np.split(ranges, split_points, axis=1)
        ):
            probe_idx, entry_idx = expand_ranges(*batch_ranges)
            yield batch_probes[probe_idx], self.fingerprints[entry_idx]


class BucketIndex:
    """An index of one bucket's build-side fingerprints and their anchors, both 64-bit integers."""

    def __init__(
        self, anchors: np.ndarray, fingerprints: np.ndarray, max_distance: int
    ):
        self._anchors = anchors
        self._fingerprints = fingerprints
        self._max_distance = max_distance
        self._by_anchor = _Directory.of(anchors, fingerprints, 0)

    def close_pairs(
        self, anchors: np.ndarray, probes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield 2-by-n arrays pairing each probe with the near matches at its anchor. Pairs may be repeated."""
        for left, right in self.candidates(anchors, probes):
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= self._max_distance
            ) & (left != right)
            if is_match.any():
                yield np.stack([left[is_match], right[is_match]])

    def candidates(
        self, anchors: np.ndarray, probes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs for each probe by band lookup, or by scanning its whole anchor if cheaper."""
        anchor_ranges = self._by_anchor.ranges(anchors, probes)
        if len(
            large_idx := np.flatnonzero(_range_sizes(anchor_ranges) > _SMALL_GROUP_SIZE)
        ):
            band_ranges = [
                index.ranges(anchors[large_idx], probes[large_idx])
                for index in self._by_strand
            ]
            use_bands = (
                sum(map(_range_sizes, band_ranges))
                < _range_sizes(anchor_ranges)[large_idx]
            )
            anchor_ranges[:, large_idx[use_bands]] = 0
            for index, ranges in zip(self._by_strand, band_ranges):
                yield from index.meetings(
                    probes[large_idx[use_bands]], ranges[:, use_bands]
                )
        yield from self._by_anchor.meetings(probes, anchor_ranges)

    @cached_property
    def _by_strand(self) -> list[_Directory]:
        bits = 1 << np.arange(64, dtype=np.int64)
        n_bands = self._max_distance + 1
        masks = (np.bitwise_or.reduce(bits[band::n_bands]) for band in range(n_bands))
        return [
            _Directory.of(self._anchors, self._fingerprints, mask) for mask in masks
        ]


def _compute_join_keys(
    anchors: np.ndarray, fingerprints: np.ndarray, mask: int
) -> np.ndarray:
    """Hash each anchor and masked fingerprint into a join key. Collisions only cause extra comparisons."""
    return anchors * _ANCHOR_MULTIPLIER + (fingerprints & mask)


def _range_sizes(ranges: np.ndarray) -> np.ndarray:
    return ranges[1] - ranges[0]
