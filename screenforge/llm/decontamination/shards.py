"""Per-task logic for indexing a shard of training texts and searching it for a block of benchmark items."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.llm.decontamination.suffix_array import (
    QUERY_END,
    SEPARATOR,
    SuffixArray,
)
from screenforge.llm.kernels import bytes_of, expand_ranges
from screenforge.llm.words import Words, split_words


class ItemBlock(NamedTuple):
    """Concatenated benchmark items. The last four arrays have one entry per word, i.e. per suffix.

    Suffixes are sorted by their leading words to improve cache locality across consecutive searches.
    """

    item_ids: list[str | None]
    alphabet: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    word_numbers: np.ndarray
    item_lengths: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]]) -> "ItemBlock":
        words = split_words(pa.array([text for _, text in items], pa.large_binary()))
        alphabet = words.values.unique()
        symbols, item_starts = _encode_words(words, alphabet, QUERY_END)
        starts = np.flatnonzero(symbols != QUERY_END)
        prefix_order = np.lexsort([symbols[starts + 1], symbols[starts]])
        starts = starts[prefix_order]
        item_idx = words.text_numbers[prefix_order]
        item_ids = [item_id for item_id, _ in items]
        return cls(
            item_ids,
            alphabet,
            symbols,
            starts,
            item_idx,
            starts - item_starts[item_idx],
            words.counts[item_idx],
        )


def broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the items as one or more blocks, each holding at most ``block_bytes`` of text or a single item."""

    def broadcast_block(items: list) -> Broadcast:
        return benchmark.sparkSession.sparkContext.broadcast(tuple(ItemBlock.of(items)))

    items, n_bytes = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), bytes_of()
    ).toLocalIterator():
        if items and n_bytes + len(text) > block_bytes:
            yield broadcast_block(items)
            items, n_bytes = [], 0
        if text:
            items.append((item_id, text))
            n_bytes += len(text)
    yield broadcast_block(items)


class Shard:
    """A suffix array index over a batch of training texts.

    Words outside the block's vocabulary can never match, so they are encoded as separators, like text
    boundaries. This does not affect the matches and lets most suffix comparisons end after a few words.
    """

    def __init__(self, texts: pa.Array, block: ItemBlock):
        words = split_words(texts)
        symbols, self._text_starts = _encode_words(words, block.alphabet, SEPARATOR)
        self._block = block
        self._n_words = words.counts
        self._index = SuffixArray(symbols)
        self._longest = self._index.longest_matches(block.symbols, block.starts)

    def hits(self, window_words: int) -> list[tuple]:
        """Return the word count, matched spans and matched item ids for each text."""
        block, index = self._block, self._index
        lengths = np.minimum(block.item_lengths, window_words)
        matched = np.flatnonzero(self._longest >= lengths)
        lows, highs = index.ranges(
            block.symbols, block.starts[matched], lengths[matched]
        )
        # Deduplicate windows shared by multiple items so each occurrence is processed only once.
        windows, inverse = np.unique(
            np.stack([lows, highs, lengths[matched]]), axis=1, return_inverse=True
        )
        item_ids_by_window = defaultdict(set)
        for window_idx, item_idx in zip(
            inverse.ravel().tolist(), block.items[matched].tolist()
        ):
            item_ids_by_window[window_idx].add(block.item_ids[item_idx])

        window_indices, suffix_ranks = expand_ranges(windows[0], windows[1])
        positions = index.order[suffix_ranks]
        item_ids_by_text = [set() for _ in self._n_words]
        for text_idx, window_idx in set(
            zip(self._text_of(positions).tolist(), window_indices.tolist())
        ):
            item_ids_by_text[text_idx] |= item_ids_by_window[window_idx]

        starts, ends = _merge_spans(positions, positions + windows[2][window_indices])
        spans = [[] for _ in self._n_words]
        text_indices = self._text_of(starts)
        for text_idx, span in zip(
            text_indices,
            np.stack([starts, ends], axis=1) - self._text_starts[text_indices, None],
        ):
            spans[text_idx].append(tuple(span))
        return list(
            zip(
                self._n_words, spans, [sorted(ids - {None}) for ids in item_ids_by_text]
            )
        )

    def longest_matches(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return the length and first location of the longest match for each matching benchmark suffix."""
        block, index = self._block, self._index
        matched = np.flatnonzero(self._longest)
        bounds = index.ranges(
            block.symbols, block.starts[matched], self._longest[matched]
        )
        ranges, inverse = np.unique(bounds, axis=1, return_inverse=True)
        first_positions = np.minimum.reduceat(
            np.append(index.order, 0), ranges.T.ravel()
        )[::2][inverse.ravel()]
        text_indices = self._text_of(first_positions)
        return pa.record_batch(
            {
                "item_id": pa.array(block.item_ids, pa.string()).take(
                    block.items[matched]
                ),
                "item_word": block.word_numbers[matched],
                "match_words": self._longest[matched],
                "doc_id": doc_ids.take(text_indices),
                "doc_word": first_positions - self._text_starts[text_indices],
            }
        )

    def _text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text_starts, positions, side="right") - 1


def _encode_words(
    words: Words, alphabet: pa.Array, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 1-based word ids and text start offsets. ``sentinel`` replaces unknown words and ends each text."""
    symbols = np.full(len(words.values) + len(words.counts), sentinel, np.int32)
    word_ids = (
        pc.index_in(words.values, alphabet).fill_null(sentinel - 1).to_numpy() + 1
    )
    symbols[np.arange(len(word_ids)) + words.text_numbers] = word_ids
    return symbols, np.cumsum(words.counts + 1) - (words.counts + 1)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]
