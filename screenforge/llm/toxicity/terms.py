"""Term indexing and counting. A term is a whole word or a stem with a trailing wildcard, such as ``idio*``.

Stems generalise from a few examples to a word's other forms, in any language.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screenforge.llm.words import split_words

STEM_CHARS = (4, 5, 7)


def terms_overlap(first: str, second: str) -> bool:
    """Return whether a single word can match both terms."""
    return first == second or any(
        stem.endswith("*") and other.startswith(stem[:-1])
        for stem, other in ((first, second), (second, first))
    )


class TermMatrix(NamedTuple):
    """Sparse (COO) document-term matrix, sorted by text. Each entry counts the distinct words matching a term."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


class TermIndex:
    """Term index over a batch of valid UTF-8 texts. Stems are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        self._distinct = encoded.dictionary.cast(pa.string())
        self._n_words = words.counts
        word_text_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) * len(texts)
            + words.text_numbers
        )
        self._words, self._texts = np.divmod(
            word_text_keys[np.diff(word_text_keys, prepend=-1) != 0], len(texts)
        )

    def count(self, vocabulary: Sequence[str]) -> TermMatrix:
        """Build the document-term matrix for a ``vocabulary`` of distinct terms."""
        vocab_array = pa.array(vocabulary, pa.string())
        vocab_size = max(len(vocabulary), 1)
        flat_indices = []
        for forms in self._forms():
            term_indices = (
                pc.index_in(forms, vocab_array).fill_null(-1).to_numpy()[self._words]
            )
            matches = np.flatnonzero(term_indices >= 0)
            flat_indices.append(
                self._texts[matches] * vocab_size + term_indices[matches]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return TermMatrix(
            flat_indices // vocab_size, flat_indices % vocab_size, counts, self._n_words
        )

    def sum_over_uses(self, **values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sum per-text ``values`` by ``term``, counting a text once for each distinct matching word."""
        word_sums = {
            name: np.bincount(self._words, value[self._texts])
            for name, value in values.items()
        }
        for forms in self._forms():
            encoded = forms.dictionary_encode(null_encoding="encode")
            term_sums = {
                name: np.bincount(encoded.indices, sums).astype(float)
                for name, sums in word_sums.items()
            }
            yield pa.record_batch({"term": encoded.dictionary, **term_sums}).drop_null()

    def _forms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems at each length, with null where a word is too short."""
        yield self._distinct
        lengths = pc.utf8_length(self._distinct)
        for n_chars in STEM_CHARS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self._distinct, 0, n_chars), "*", ""
            )
            yield pc.if_else(pc.greater_equal(lengths, n_chars), stems, None)
