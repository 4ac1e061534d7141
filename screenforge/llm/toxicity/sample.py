"""Bounded text sampling for lexicon mining and classifier training."""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.dedup.fingerprints import shingle_hashes
from screenforge.llm.kernels import make_slice_udf, slices, text_of, make_value_udf
from screenforge.llm.toxicity.terms import TermIndex, TermMatrix
from screenforge.storage.scratch import materialize

# Minimum share and count of a term's occurrences in toxic texts for it to be a candidate feature.
MIN_TOXIC_SHARE = 0.6
MIN_TOXIC_OCCURRENCES = 2.5

_MINHASH_SHINGLE_WORDS = 5
_MINHASH_MULTIPLIERS = np.array(
    [[1], [0x9E3779B97F4A7C15], [0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64
)


class Examples(NamedTuple):
    """Term counts, toxicity probabilities and sample weights of the sampled texts."""

    matrix: TermMatrix
    targets: np.ndarray
    weights: np.ndarray


def valid_utf8_bytes() -> Column:
    """Return the text column as valid UTF-8 bytes, the input format of this package's kernels."""
    return F.make_valid_utf8(text_of()).cast("binary")


def sample_labels(labels_df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` ids with their ``label``, dropping nulls and averaging conflicting labels."""
    valid_df = labels_df.select("doc_id", F.col("toxic").cast("double")).dropna()
    sampled_df = _sample_ids(
        valid_df, size, F.avg(F.expr("double(toxic > 0)")).alias("label")
    )
    return materialize(sampled_df, "sampled-labels")


def sample_texts(docs_df: DataFrame, labels_df: DataFrame, size: int) -> DataFrame:
    """Return ``text``, ``label`` and ``weight`` for the labelled documents and at most ``size`` others.

    Near-duplicates share the weight of a single text. Otherwise every rare word in a heavily duplicated
    toxic text would appear predictive of toxicity.
    """
    ids_df = labels_df.join(
        _sample_ids(docs_df.select("doc_id").dropna(), size, F.count("*")),
        "doc_id",
        "full",
    )
    minhash_udf = make_value_udf(lambda: _compute_minhash_keys, "array<bigint>")
    texts_df = materialize(
        docs_df.select("doc_id", "text")
        .join(F.broadcast(ids_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(valid_utf8_bytes()).alias("text"))
        .withColumn("families", minhash_udf(F.col("text"))),
        "sampled-texts",
    )
    keys_df = texts_df.select("doc_id", F.explode("families").alias("family"))
    sizes_df = keys_df.groupBy("family").count().filter("count > 1")
    weights_df = (
        keys_df.join(F.broadcast(sizes_df), "family")
        .groupBy("doc_id")
        .agg(F.expr("1 / max(count) AS weight"))
    )
    weighted_df = texts_df.join(
        F.broadcast(materialize(weights_df, "sample-weights")), "doc_id", "left"
    )
    return weighted_df.selectExpr(
        "doc_id", "text", "label", "coalesce(weight, 1D) AS weight"
    )


def select_predictive_terms(texts_df: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most associated with a high ``target``, ordered by strength and then specificity."""

    def sum_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            weights = batch["weight"].to_numpy()
            targets = batch["target"].to_numpy()
            yield from TermIndex(batch["text"]).sum_over_uses(
                total=weights, toxic=weights * targets
            )

    top_terms_df = (
        texts_df.select("text", "weight", "target")
        .mapInArrow(sum_terms, "term string, total double, toxic double")
        .groupBy("term")
        # Round so that floating-point summation order does not affect the ranking.
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in ("total", "toxic")))
        .filter(
            f"toxic >= {MIN_TOXIC_OCCURRENCES} AND toxic >= {MIN_TOXIC_SHARE} * total"
        )
        .orderBy(
            F.expr("total - 2 * toxic"),
            F.col("term").endswith("*"),
            -F.length("term"),
            "term",
        )
        .limit(max_terms)
    )
    return [row.term for row in top_terms_df.collect()]


def collect_examples(texts_df: DataFrame, vocabulary: list[str]) -> Examples:
    """Collect the sample's ``vocabulary`` term counts to the driver; the raw texts stay on the executors."""

    def count_terms(texts: pa.Array) -> pa.Array:
        matrix = TermIndex(texts).count(vocabulary)
        offsets = np.searchsorted(matrix.texts, np.arange(len(texts) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (matrix.terms, matrix.counts)
        ]
        return pa.StructArray.from_arrays(
            [*lists, matrix.n_words], ["terms", "counts", "n_words"]
        )

    count_terms_udf = make_slice_udf(
        lambda: count_terms, "terms array<int>, counts array<int>, n_words bigint"
    )
    rows = texts_df.select(
        "doc_id", "target", "weight", count_terms_udf(F.col("text")).alias("counted")
    )
    rows = (
        rows.select("doc_id", "target", "weight", "counted.*")
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = TermMatrix(
        pc.list_parent_indices(rows["terms"]).to_numpy(),
        pc.list_flatten(rows["terms"]).to_numpy(),
        pc.list_flatten(rows["counts"]).to_numpy(),
        rows["n_words"].to_numpy(),
    )
    return Examples(matrix, rows["target"].to_numpy(), rows["weight"].to_numpy())


def _sample_ids(df: DataFrame, size: int, agg_expr: Column) -> DataFrame:
    """Sample at most ``size`` ids by hash, filtering out most other rows before the shuffle."""
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    candidates_df = df.filter(hash_fraction < 4 * size / max(df.count(), 1))
    return (
        candidates_df.groupBy("doc_id")
        .agg(agg_expr)
        .orderBy(hash_fraction, "doc_id")
        .limit(size)
    )


def _compute_minhash_keys(text: bytes) -> list[int]:
    """Return MinHash values of the text's shingles. Near-duplicates very likely share at least one."""
    minima = [
        (hashes * _MINHASH_MULTIPLIERS).min(axis=1)
        for hashes in shingle_hashes(text, _MINHASH_SHINGLE_WORDS)
    ]
    return np.min(minima, axis=0).view(np.int64).tolist() if minima else []
