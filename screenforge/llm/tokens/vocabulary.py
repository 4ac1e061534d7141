"""A byte-level BPE vocabulary and its linear-time encoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*:
running BPE on just that pair's bytes yields the same two tokens. So instead of applying merges to the
text, the encoder takes the longest token at each position, falls back to shorter ones until one is
compatible with the previous token, and backtracks if none is. Only one valid sequence ends at any
position, so failed positions are never retried.
"""

import os
from base64 import b64decode
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from pathlib import Path
from sys import getsizeof

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import SparkSession

from screenforge.llm.tokens.pre_tokens import PreTokens, character_classes, split_texts

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 100
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup ``tables``, broadcast to the executors. Their size is determined by the ranks file.

    They hold the tokens by id, each token's longest proper prefix that is also a token, an Aho-Corasick
    automaton of all tokens, and the character classes. Tokens are stored as Latin-1 strings, one
    character per byte, because the automaton only accepts strings.
    """

    tables: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | os.PathLike | None = None
    ) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line, by default from ``TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        lines = [line.split() for line in path.read_bytes().splitlines() if line]
        return cls.of(spark, {b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, spark: SparkSession, byte_ranks: dict[bytes, int]) -> "Vocabulary":
        ranks = {
            token.decode("latin-1"): rank for token, rank in byte_ranks.items() if token
        }
        if any(chr(byte) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        vocab_size = max(ranks.values()) + 1
        tokens = [None] * vocab_size
        prefix_ids = [_NO_TOKEN] * vocab_size
        automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            tokens[rank], prefix_ids[rank] = token, next(
                (ranks[p] for p in prefixes if p in ranks), _NO_TOKEN
            )
            # The automaton reports end positions, so match in reverse to get start positions.
            automaton.add_word(token[::-1], rank)
        automaton.make_automaton()
        return cls(
            spark.sparkContext.broadcast(
                (tokens, prefix_ids, automaton, character_classes())
            )
        )


class BoundedCache(dict):
    """A memoization cache for ``compute`` that is cleared when full to bound memory usage."""

    def __init__(self, compute: Callable):
        self._compute, self._n_bytes = compute, 0

    def __missing__(self, key: Hashable):
        if self._n_bytes > _CACHE_BYTES:
            self.clear()
            self._n_bytes = 0
        self._n_bytes += _CACHE_ENTRY_BYTES + getsizeof(key)
        value = self[key] = self._compute(key)
        return value


class Encoder:
    """A per-task BPE encoder for pre-tokens, backed by a vocabulary's ``tables``."""

    def __init__(self, tables: Broadcast):
        tokens, self._shorter, self._automaton, self._classes = tables.value
        self._ranks = ranks = {token: rank for rank, token in enumerate(tokens)}
        self._lengths = [len(token or "") for token in tokens]
        vocab_size = len(tokens)
        histories = BoundedCache(lambda token: _merge_history(ranks, tokens[token]))
        self._compatible = BoundedCache(
            lambda pair: _is_compatible_pair(
                ranks, histories[pair // vocab_size], histories[pair % vocab_size]
            )
        )

    def split(self, texts: list[str]) -> PreTokens:
        return split_texts(texts, self._classes)

    def encode(self, pre_token: str) -> list[int]:
        latin1_text = pre_token.encode().decode("latin-1")
        if latin1_text in self._ranks:
            return [self._ranks[latin1_text]]

        # Positions are byte offsets from the end. The longest match at each position is reported first.
        longest_match = dict(reversed(list(self._automaton.iter(latin1_text[::-1]))))
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._compatible
        ids, failed, pos = [], set(), len(latin1_text) - 1
        token = longest_match[pos]
        vocab_size = len(lengths)
        while True:
            if token == _NO_TOKEN:
                failed.add(pos)
                pos += lengths[ids[-1]]
                token = prefix_ids[ids.pop()]
            elif (next_pos := pos - lengths[token]) in failed or (
                ids and not compatible[ids[-1] * vocab_size + token]
            ):
                token = prefix_ids[token]
            else:
                ids.append(token)
                if next_pos < 0:
                    return ids
                pos, token = next_pos, longest_match[next_pos]


def _merge_history(ranks: dict[str, int], token: str) -> list[tuple] | None:
    """Trace the BPE merges that build a token, recording (next merge rank, first part, last part) per step.

    Returns None if merging the token's bytes does not produce the token.
    """
    parts, history = list(token), []
    while len(parts) > 1:
        rank, merge_index = min(
            (ranks.get(left + right, inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == inf:
            return None
        history.append((rank, parts[0], parts[-1]))
        parts[merge_index] += parts.pop(merge_index + 1)
    return [*history, (inf, token, token)]


def _is_compatible_pair(
    ranks: dict[str, int], left: list[tuple] | None, right: list[tuple] | None
) -> bool:
    """Return whether two adjacent merge histories complete without a cross-boundary merge taking priority."""
    left_step = right_step = 0
    while left and right:
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
            left[left_step],
            right[right_step],
        )
        if left_rank > ranks.get(left_suffix + right_prefix, inf) <= right_rank:
            break
        if right_rank < left_rank:
            right_step += 1
        elif left_rank < inf:
            left_step += 1
        else:
            return True
    return False
