"""SimHash fingerprints (Charikar, STOC 2002) of word shingles."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

HASH_SEED = 42

_CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hash of every shingle, including duplicates, in arrays of bounded length.

    The text is split on ASCII whitespace, A-Z are lowercased, and each shingle's words are joined with
    a space. A text shorter than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words: list[bytes] = []
    start, is_short = 0, True
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = boundary.end() if boundary else len(text)
        words += text[start:end].lower().split()
        if len(words) >= shingle_words:
            yield _hash_shingles(
                map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = end
    if is_short and words:
        yield _hash_shingles(iter([b" ".join(words)]))


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed 64-bit integer with the bits that are set in more than half of the shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _hash_shingles(shingles: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
