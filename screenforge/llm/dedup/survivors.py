"""Select one document to keep from each duplicate group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.kernels import temp_column_name, text_of
from screenforge.llm.sieve import Sieve
from screenforge.operators.joins import lookup_join
from screenforge.storage.scratch import materialize


def text_hash() -> Column:
    """Hash the text to distinguish documents that share an id."""
    return F.xxhash64(text_of())


def keep_one_per_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the first document in each group and all ungrouped documents.

    ``members`` holds the ``doc_id``, ``text_hash`` and ``group`` of every grouped row. Rows are ordered
    by ascending id, nulls last. Ties are broken by the text hash and then a hash of the whole row, and
    exactly one of several identical rows is kept. A ``Sieve`` prefilters the documents so that only
    possible duplicates take part in the join.
    """
    rank = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    ranked_df = materialize(
        members.groupBy("group", rank.alias("rank")).count(), "group-members"
    )
    min_ranks_df = ranked_df.groupBy("group").agg(F.min("rank").alias("first"))
    duplicates_df = lookup_join(
        ranked_df.withColumn("doc_id", F.col("rank.doc_id")), min_ranks_df, ["group"]
    )

    join_key = temp_column_name("key")
    duplicates_df = duplicates_df.filter("rank != first OR count > 1").select(
        "doc_id",
        F.struct("doc_id", "rank.text_hash").alias(join_key),
        F.expr("rank != first AS goes"),
        "count",
    )
    duplicates_df = materialize(duplicates_df, "surplus")

    candidates_df, passthrough_df = Sieve.of(duplicates_df).split(docs)
    candidates_df = candidates_df.select(
        F.struct("doc_id", text_hash().alias("text_hash")).alias(join_key),
        F.struct("*").alias("row"),
    )
    if not duplicates_df.filter("count > 1").isEmpty():
        # Salting cannot spread identical rows across partitions, so reduce them before the shuffle.
        candidates_df = candidates_df.groupBy(join_key).agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
    return passthrough_df.union(
        candidates_df.join(duplicates_df.filter("goes"), join_key, "left_anti").select(
            "row.*"
        )
    )
