"""Exact copies, found by progressive refinement with SQL functions alone.

Documents are grouped by length, the groups that have company are divided by a hash of their first
characters, and only those that still have company are read again for a SHA-256 of the whole text.
Every grouping is a count or a minimum, so a text with a billion copies is reduced before the
shuffle, and no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.dedup.survivors import keep_one_per_group, text_hash
from screenforge.llm.kernels import temp_column_name, text_of
from screenforge.llm.sieve import Sieve
from screenforge.operators.joins import lookup_join
from screenforge.storage.scratch import materialize

PREFIX_CHARS = 64


def normalized_text() -> Column:
    """The text with each run of ASCII white space replaced by one space; the ends are not trimmed."""
    text = F.replace(text_of(), F.lit("\n"), F.lit(" "))
    # A lone space is left unmatched, as rewriting each one would cost more than everything else.
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, also: Sequence[Column] = ()
) -> DataFrame:
    """Per row: ``doc_id``, the ``keep_id`` of its group of equal texts, ``group_size`` and ``kept``.

    Texts are equal if ``normalized_text`` makes them identical, and null equals empty. The smallest
    id of a group is kept. Repeated rows each count, and all that bear that id are marked ``kept``; a
    null id is kept only in a group without another. ``also`` adds named expressions on ``docs``.
    """
    digest = temp_column_name("digest")
    rows = materialize(_with_digest(docs, prefix_chars, digest, also), "digests")
    hashed = rows.filter(F.col(digest).isNotNull())
    groups = hashed.groupBy(digest).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = lookup_join(hashed, groups.filter("group_size > 1"), [digest], "left")

    keep_id = F.coalesce("keep_id", "doc_id")
    return grouped.unionByName(
        rows.filter(F.isnull(digest)), allowMissingColumns=True
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *rows.columns[2:],
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns; a repeated one stays once."""
    rows = _with_digest(docs, prefix_chars, "group", [text_hash().alias("text_hash")])
    return keep_one_per_group(
        docs, materialize(rows, "digests").filter("group IS NOT NULL")
    )


def find_duplicate_candidates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """The ``doc_id`` of each row that agrees with another in length and in its first characters."""
    normalized = docs.select("doc_id", normalized_text().alias("text"))
    rows = normalized.select(
        "doc_id",
        F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix_hash"),
    )
    rows = materialize(rows, "outlines")
    for keys in (["length"], ["length", "prefix_hash"]):
        shared = rows.groupBy(*keys).count().filter("count > 1").drop("count")
        rows = lookup_join(rows, shared, keys, "left_semi")
    return rows.select("doc_id")


def _with_digest(
    docs: DataFrame, prefix_chars: int, name: str, also: Sequence[Column]
) -> DataFrame:
    """Each row's id and full hash, which is null where the cheaper keys show that it has no copy."""
    survivors = Sieve.of(find_duplicate_candidates(docs, prefix_chars))
    digest = F.when(survivors.may_hold(), F.unhex(F.sha2(normalized_text(), 256)))
    return survivors.attach(docs).select("doc_id", digest.alias(name), *also)
