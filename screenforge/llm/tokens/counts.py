"""Maintain exact token counts as cleaning steps edit the text, without re-encoding it in full.

``count_tokens`` reads each text once and attaches a ``CountTree``. The resulting table can be stored
and updated with ``apply_edits`` any number of times. Neither function requires a shuffle.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.llm.kernels import make_slice_udf, text_of, make_value_udf
from screenforge.llm.tokens.count_tree import CountTree
from screenforge.llm.tokens.vocabulary import Encoder, BoundedCache, Vocabulary

_EDITED_SCHEMA = (
    "text string, n_tokens bigint, tree binary, n_tokens_before bigint, n_reread bigint"
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and ``tree`` for each row. Null text becomes an empty string."""
    tables = vocabulary.tables
    count_udf = make_slice_udf(
        lambda: _CachedTokenCounter(tables).count_texts, "n_tokens bigint, tree binary"
    )
    texts = docs.select("doc_id", F.make_valid_utf8(text_of()).alias("text"))
    return texts.withColumn("counted", count_udf(F.col("text"))).select(
        "doc_id", "text", "counted.*"
    )


def apply_edits(
    token_counts: DataFrame, vocabulary: Vocabulary, edits_column: str = "edits"
) -> DataFrame:
    """Apply edits to ``count_tokens`` output, adding ``n_tokens_before`` and ``n_reread`` (characters rescanned).

    ``edits_column`` names an array of ``start``, ``end`` and ``replacement`` structs. Offsets are zero-based,
    in code points, and are relative and clamped to the text after the previous edit. An ``end`` that is null
    or before ``start`` inserts; a null ``replacement`` deletes. A null array, edit or ``start`` is a no-op.
    A row whose tree is null or does not match the text length is recounted from scratch.
    """
    tables = vocabulary.tables
    edit_udf = make_value_udf(lambda: _CachedTokenCounter(tables).edit, _EDITED_SCHEMA)
    row = F.struct(
        F.make_valid_utf8(text_of()).alias("text"),
        "tree",
        F.col(edits_column).alias("edits"),
    )
    return token_counts.select("doc_id", edit_udf(row).alias("edited")).select(
        "doc_id", "edited.*"
    )


class _CachedTokenCounter:
    """A per-task token counter that caches counts to avoid re-encoding repeated pre-tokens."""

    def __init__(self, tables: Broadcast):
        self._encoder = encoder = Encoder(tables)
        self._count = BoundedCache(
            lambda pre_token: len(encoder.encode(pre_token))
        ).__getitem__

    def count_texts(self, texts: pa.Array) -> pa.Array:
        trees = self._trees(texts.to_pylist())
        return pa.array(
            [{"n_tokens": tree.n_tokens, "tree": tree.to_bytes()} for tree in trees]
        )

    def edit(self, row: dict) -> tuple:
        text, n_reread = row["text"], 0
        tree = CountTree.from_bytes(row["tree"]) if row["tree"] else None
        if tree is None or tree.n_chars != len(text):
            [tree], n_reread = self._trees([text]), len(text)
        n_tokens_before = tree.n_tokens
        for edit in row["edits"] or []:
            if edit is not None and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                end = min(max(edit["end"] or 0, start), len(text))
                text = text[:start] + (edit["replacement"] or "") + text[end:]
                n_reread += tree.update(text, start, end, self._count)
        return text, tree.n_tokens, tree.to_bytes(), n_tokens_before, n_reread

    def _trees(self, texts: list[str]) -> list[CountTree]:
        pre_tokens = self._encoder.split(texts)
        n_tokens = np.fromiter(map(self._count, pre_tokens.distinct), np.int32)[
            pre_tokens.numbers
        ]
        sizes = np.column_stack([pre_tokens.n_chars, n_tokens])
        return [
            CountTree.of(sizes[start:end])
            for start, end in pairwise(pre_tokens.offsets)
        ]
