"""An inverted index mapping byte trigrams of lowercased text to document ids."""

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.kernels import text_of
from screenforge.llm.secrets.trigram_query import TrigramQuery

# Texts are split into overlapping chunks first, so exploded trigram rows never carry a long text.
_CHUNK_BYTES = 512


def build_trigram_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct pairs of binary ``trigram`` and ``doc_id``.

    The full index can be stored and reused for any future rule. For a single scan, pass ``trigrams``
    to build only the postings that its rules need.
    """
    texts = docs.select("doc_id", F.lower(text_of()).cast("binary").alias("text"))
    starts = F.sequence(F.lit(0), F.length("text"), F.lit(_CHUNK_BYTES))
    chunks = F.transform(
        starts, lambda start: F.substring("text", start + 1, F.lit(_CHUNK_BYTES + 2))
    )
    postings = (
        texts.select("doc_id", F.explode(chunks).alias("piece"))
        .filter("length(piece) >= 3")
        .selectExpr(
            "doc_id", "piece", "explode(sequence(1, length(piece) - 2)) AS start"
        )
        .selectExpr("substring(piece, start, 3) AS trigram", "doc_id")
    )
    if trigrams is not None:
        postings = postings.join(
            _build_trigram_lookup(docs, sorted(trigrams)), "trigram", "left_semi"
        )
    return postings.distinct()


def candidates(postings: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return the pairs of ``doc_id`` and ``query`` id where the document's trigrams satisfy the query.

    All queries are evaluated in one pass: the posting lists they reference are aggregated into a
    bitset per document, so intersections and unions become bit tests.
    """
    trigrams = sorted(set().union(*(query.trigrams for query in queries.values())))
    trigram_ids = {trigram: trigram_id for trigram_id, trigram in enumerate(trigrams)}

    def to_predicate(term: str | TrigramQuery) -> Column:
        if isinstance(term, str):
            return F.expr(
                f"getbit(held_{trigram_ids[term] // 64}, {trigram_ids[term] % 64}) = 1"
            )
        return reduce(
            operator.and_ if term.needs_all else operator.or_,
            map(to_predicate, term.terms),
        )

    bitset_aggs = [
        F.expr(
            f"bit_or(IF(number DIV 64 = {word}, shiftleft(1L, number % 64), 0L)) AS held_{word}"
        )
        for word in range(len(trigrams) // 64 + 1)
    ]
    matches = F.array_compact(
        F.array(
            *(
                F.when(to_predicate(query), query_id)
                for query_id, query in queries.items()
            )
        )
    )
    bitsets = (
        postings.join(_build_trigram_lookup(postings, trigrams), "trigram")
        .groupBy("doc_id")
        .agg(*bitset_aggs)
    )
    return bitsets.select("doc_id", F.explode(matches).alias("query"))


def _build_trigram_lookup(df: DataFrame, trigrams: list[str]) -> DataFrame:
    """Build a broadcast lookup table of the rules' trigrams. Its size is independent of the corpus."""
    lookup = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(trigrams).cast("array<binary>"))
    )
    return F.broadcast(lookup.toDF("number", "trigram"))
