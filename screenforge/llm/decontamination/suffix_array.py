"""A suffix array over integer symbols, with vectorized construction and search."""

from typing import NamedTuple

import numpy as np

# Marks a boundary in the indexed text that matches cannot cross. Regular symbols are positive.
SEPARATOR = 0
# Terminates each query and never matches a symbol in the text.
QUERY_END = -1

_CELLS_PER_BATCH = 1 << 20
_MAX_PREFIX_SYMBOLS = 4


class InsertionPoint(NamedTuple):
    """Each query's insertion index in the suffix array and its longest match with an adjacent suffix."""

    place: np.ndarray
    longest: np.ndarray


class SuffixArray:
    """Suffix array of ``SEPARATOR``-terminated ``symbols``; ``order`` sorts suffixes up to their first separator.

    The first few symbols of each suffix are packed into an integer prefix key. A binary search on these keys
    resolves most queries; further symbols are compared only for suffixes that share the query's key.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)
        self._absent_symbol = int(symbols.max(initial=SEPARATOR)) + 1
        self._symbol_bits = self._absent_symbol.bit_length()
        self._head_symbols = min(63 // self._symbol_bits, _MAX_PREFIX_SYMBOLS)
        self._heads, _ = self._heads_of(symbols, self.order, len(symbols) - self.order)

    def longest_matches(self, query: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix found in the text for each suffix of ``query``."""
        return self._search(query, starts, len(query) - starts, behind=False).longest

    def ranges(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of ``order`` whose suffixes start with each substring of ``query``."""
        return np.stack(
            [
                self._search(query, starts, lengths, behind).place
                for behind in (False, True)
            ]
        )

    def _search(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray, behind: bool
    ) -> InsertionPoint:
        """Binary-search for all substrings at once, skipping the prefix known to match both bounds."""
        bounds, bound_lcps = self._bracket(query, starts, lengths)
        active = np.arange(len(starts))
        while len(active := active[bounds[1, active] - bounds[0, active] > 1]):
            middle = bounds[:, active].sum(axis=0) // 2
            text_pos = self.order[middle]
            query_pos = starts[active]
            limit = lengths[active]
            lcp = self._extend(
                query, text_pos, query_pos, bound_lcps[:, active].min(axis=0), limit
            )
            is_greater = self.symbols[text_pos + lcp] > query[query_pos + lcp]
            side = np.where(lcp == limit, not behind, is_greater).astype(int)
            bounds[side, active], bound_lcps[side, active] = middle, lcp
        return InsertionPoint(bounds[1], bound_lcps.max(axis=0))

    def _bracket(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exclusive search bounds for each substring's prefix key and the common prefix length at each."""
        bits = self._symbol_bits
        width = self._head_symbols
        prefix_keys, prefix_lengths = self._heads_of(query, starts, lengths)
        max_keys = prefix_keys | (2 ** (bits * width) - 1) >> (bits * prefix_lengths)
        bounds = np.stack(
            [
                np.searchsorted(self._heads, prefix_keys) - 1,
                np.searchsorted(self._heads, max_keys, "right"),
            ]
        )
        diff_bits = np.append(self._heads, SEPARATOR)[bounds] ^ prefix_keys
        bound_lcps = np.zeros_like(bounds)
        for n_trailing in range(1, width):
            bound_lcps += diff_bits < 2 ** (bits * n_trailing)
        return bounds, np.minimum(bound_lcps, prefix_lengths)

    def _heads_of(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each substring's prefix key, zero-padded from its end or first separator, and unpadded length."""
        prefix_keys, prefix_lengths = np.zeros((2, len(starts)), np.int64)
        in_prefix = np.ones(len(starts), bool)
        for offset in range(self._head_symbols):
            symbol = np.minimum(
                symbols.take(starts + offset, mode="clip"), self._absent_symbol
            )
            in_prefix &= (symbol > SEPARATOR) & (offset < lengths)
            prefix_keys = prefix_keys << self._symbol_bits | symbol * in_prefix
            prefix_lengths += in_prefix
        return prefix_keys, prefix_lengths

    def _extend(self, query, text_pos, query_pos, lcp, limit) -> np.ndarray:
        """Extend common prefix lengths to the first mismatch or ``limit``, doubling the stride at each step."""
        active, stride = np.arange(len(lcp)), 1
        while len(active):
            offsets = lcp[active, None] + np.arange(stride)
            text = self.symbols.take(text_pos[active, None] + offsets, mode="clip")
            is_equal = text == query.take(
                query_pos[active, None] + offsets, mode="clip"
            )
            all_equal = is_equal.all(axis=1)
            lcp[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
            active = active[all_equal & (lcp[active] < limit[active])]
            stride = min(2 * stride, _CELLS_PER_BATCH // (len(active) + 1) + 1)
        return np.minimum(lcp, limit)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, TCS 2007)."""
    size = len(symbols)
    order = np.flatnonzero(symbols != SEPARATOR)
    # Each separator gets a unique rank below all regular symbols, so it always breaks a tie.
    ranks = np.arange(size)
    slots = np.arange(len(order))
    keys = symbols[order]
    prefix_length = 1
    while len(slots):
        key_order = np.argsort(keys)
        order[slots] = suffixes = order[slots[key_order]]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        ranks[suffixes] = size + np.maximum.accumulate(
            np.where(is_group_start, slots, 0)
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = 2 * size * ranks[suffixes] + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
