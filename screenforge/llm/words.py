"""Word tokenization. A word is a run of ASCII letters, digits and non-ASCII bytes, with A-Z lowercased."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class Words(NamedTuple):
    """The words of a batch of texts, flattened into one array."""

    values: pa.Array
    text_numbers: np.ndarray
    counts: np.ndarray


def normalize_bytes(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace non-word bytes with spaces, preserving byte offsets."""
    return text.translate(_NORMALIZATION_TABLE)


def split_words(texts: pa.Array) -> Words:
    """Tokenize binary ``texts`` into words. The array must not contain nulls."""
    normalized = pa.array(
        [normalize_bytes(text) for text in texts.to_pylist()], pa.large_binary()
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
    is_word = pc.not_equal(pc.binary_length(tokens.values), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return Words(
        tokens.values.filter(is_word),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )
