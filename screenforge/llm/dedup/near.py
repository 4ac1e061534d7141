"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.dedup.anchor_join import link_fingerprints
from screenforge.llm.dedup.fingerprints import simhash
from screenforge.llm.dedup.survivors import keep_one_per_group, text_hash
from screenforge.llm.kernels import bytes_of, make_value_udf
from screenforge.operators.graphs import connected_components
from screenforge.operators.joins import lookup_join
from screenforge.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its component's smallest id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, with no false
    negatives. Null texts and texts without words have fingerprint 0 and are matched like any other.
    Repeated rows get the same result. Rows with a null id connect other rows but are ignored when
    choosing the ``component_id``.
    """
    fingerprints_df = _fingerprints(docs, shingle_words)
    groups_df = materialize(
        _find_duplicate_groups(fingerprints_df, max_distance), "fingerprint-groups"
    )
    component_ids_df = groups_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = lookup_join(groups_df, component_ids_df, ["group"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints_df, lookup_df, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id per ``find_near_duplicates`` component, preserving all input columns."""
    fingerprints_df = _fingerprints(docs, shingle_words, text_hash().alias("text_hash"))
    groups_df = _find_duplicate_groups(fingerprints_df, max_distance).select(
        "fingerprint", "group"
    )
    return keep_one_per_group(
        docs, lookup_join(fingerprints_df, groups_df, ["fingerprint"])
    )


def _fingerprints(
    docs: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    simhash_udf = make_value_udf(
        lambda: partial(simhash, shingle_words=shingle_words), "bigint"
    )
    fingerprints_df = docs.select(
        "doc_id", simhash_udf(bytes_of()).alias("fingerprint"), *extra_cols
    )
    return materialize(fingerprints_df, "fingerprints")


def _find_duplicate_groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``group`` and ``first_id`` of each fingerprint that is duplicated or has a near match."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    return (
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("n > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            F.coalesce("component", "fingerprint").alias("group"),
            "first_id",
        )
    )
