"""Split text into pre-tokens, which are encoded independently.

``SPLIT_PATTERN`` defines the boundaries. ``split_texts`` is a vectorized equivalent that uses character
classes to split a batch of texts without creating a Python object per pre-token.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACE = 1
_CLASS_PATTERNS = {_SPACE: r"\s+", 2: r"\p{L}+", 3: r"\p{N}+"}


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    ``numbers`` holds each pre-token's index into ``distinct``, and ``n_chars`` holds its length.
    ``offsets`` marks where each text's pre-tokens start.
    """

    distinct: list[str]
    numbers: np.ndarray
    n_chars: np.ndarray
    offsets: np.ndarray


def character_classes() -> np.ndarray:
    """Map each code point to its class in the split pattern: whitespace, letter, number, or 0 for other."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    characters = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for class_id, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = class_id
    return classes


def split_texts(texts: list[str], classes: np.ndarray) -> PreTokens:
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    starts = np.flatnonzero(
        _find_boundaries(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets, classes
        )
    )
    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (byte_offsets[starts], data))
    )
    encoded = pre_tokens.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return PreTokens(
        distinct,
        encoded.indices.to_numpy(),
        np.diff(starts),
        np.searchsorted(starts, text_offsets),
    )


def _find_boundaries(
    code_points: np.ndarray, text_offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries, with one entry before each character and one after the last."""
    class_ids = classes.take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= class_ids[1:] != class_ids[:-1]

    # Split off the last whitespace character before non-whitespace. A plain space joins the next pre-token.
    is_last_space = (class_ids == _SPACE) & is_boundary[1:] & ~is_text_boundary[1:]
    is_boundary[:-1] |= is_last_space
    is_boundary[1:] &= ~(is_last_space & (code_points == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary
