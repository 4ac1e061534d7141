"""A segment tree over a text's pre-tokens, used to update its token count incrementally after edits."""

from collections.abc import Callable

import numpy as np

from screenforge.llm.tokens.pre_tokens import SPLIT_PATTERN

LEAF_PRE_TOKENS = 8

# The split pattern looks at most this many characters past a match and has no lookbehind.
_LOOKAHEAD = 2

TokenCounter = Callable[[str], int]


class CountTree:
    """A segment tree of character and token counts. Node 1 is the root; ``n`` has children ``2n`` and ``2n + 1``.

    Each leaf covers a few consecutive pre-tokens or is empty. Nodes store lengths rather than offsets,
    so an edit updates only the affected leaves and their ancestors.
    """

    def __init__(self, sums: np.ndarray):
        self._sums = sums

    @classmethod
    def of(cls, sizes: np.ndarray) -> "CountTree":
        """Build a tree from ``sizes``, which has one row of character and token counts per pre-token."""
        return cls(_build_sum_tree(_build_leaves(sizes, LEAF_PRE_TOKENS)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def n_chars(self) -> int:
        return self._sums.item(1, 0)

    @property
    def n_tokens(self) -> int:
        return self._sums.item(1, 1)

    def update(
        self, text: str, start: int, end: int, token_counter: TokenCounter
    ) -> int:
        """Update the counts after an edit that produced ``text`` by replacing ``[start, end)`` of the old text.

        Splitting restarts at the last leaf boundary that the edit cannot affect, and stops as soon as
        it realigns with an old boundary after the edit. Returns the number of characters rescanned.
        """
        length_delta = len(text) - self.n_chars
        first_leaf, rescan_start = self._leaf_at(start - _LOOKAHEAD)
        last_leaf, boundary = self._leaf_at(end)
        boundary += self._sums.item(last_leaf, 0) + length_delta
        pre_tokens = []
        for match in SPLIT_PATTERN.finditer(text, rescan_start):
            pre_tokens.append(match[0])
            while boundary < match.end():
                last_leaf += 1
                boundary += self._sums.item(last_leaf, 0)
            if boundary == match.end():
                break
        self._replace(first_leaf, last_leaf + 1, measure(pre_tokens, token_counter))
        return boundary - rescan_start

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``offset``, clamped to the text bounds."""
        offset = min(max(offset, 0), self.n_chars - 1)
        node, start = 1, 0
        while 2 * node < len(self._sums):
            node *= 2
            if offset >= (right_start := start + self._sums.item(node, 0)):
                node, start = node + 1, right_start
        return node, start

    def _replace(self, start: int, stop: int, sizes: np.ndarray) -> None:
        """Replace the pre-tokens in leaves ``[start, stop)``. On overflow, add leaves and rebuild the tree."""
        sums = self._sums
        leaf_size = max(1, -(-len(sizes) // (stop - start)))
        if leaf_size > 2 * LEAF_PRE_TOKENS:
            new_leaves = _build_leaves(sizes, LEAF_PRE_TOKENS)
            leaves = np.vstack([sums[len(sums) // 2 : start], new_leaves, sums[stop:]])
            self._sums = _build_sum_tree(leaves[leaves[:, 0] > 0])
            return
        leaves = _build_leaves(sizes, leaf_size)
        deltas = -sums[start:stop]
        deltas[: len(leaves)] += leaves
        paths = np.arange(start, stop) >> np.arange(start.bit_length())[:, None]
        np.add.at(sums, paths, np.broadcast_to(deltas, (*paths.shape, 2)))


def measure(pre_tokens: list[str], token_counter: TokenCounter) -> np.ndarray:
    """Return the character and token counts of each pre-token."""
    return np.array(
        [list(map(len, pre_tokens)), list(map(token_counter, pre_tokens))], np.int32
    ).T


def _build_leaves(sizes: np.ndarray, leaf_size: int) -> np.ndarray:
    return np.add.reduceat(sizes, np.arange(0, len(sizes), leaf_size))


def _build_sum_tree(leaves: np.ndarray) -> np.ndarray:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = np.zeros((2 * width, 2), "<i4")
    sums[width : width + len(leaves)] = leaves
    while width > 1:
        sums[width // 2 : width] = (
            sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
        )
        width //= 2
    return sums
