"""Detect benchmark contamination by searching every training shard for every benchmark item.

The search runs on the existing corpus partitions. Each task splits its documents into shards of a few
megabytes, builds a suffix array per shard and binary-searches it for every suffix of every item. The
benchmark is broadcast in size-limited blocks, and each block requires one scan of the corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.decontamination.shards import ItemBlock, Shard, broadcast_blocks
from screenforge.llm.kernels import (
    arrow_type,
    bytes_of,
    make_slice_udf,
    slices,
    temp_column_name,
)
from screenforge.operators.joins import lookup_join, union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 4 << 20

_HITS_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. A document word is a hit if it falls inside any
    occurrence of a window; ``spans`` are half-open word index ranges covering exactly those words.
    ``item_ids`` holds the distinct ids of the matched items as sorted strings. A document is contaminated
    if it has hits and they account for at least ``min_hit_percent`` percent of its words.

    Null texts are treated as empty in both inputs. Duplicate items count once, and items with a null id
    produce hits but are omitted from ``item_ids``. Each document row is evaluated independently.
    """
    result_col = temp_column_name("verdict")
    scored_df = _with_contamination(
        docs.select("doc_id", "text"),
        benchmark,
        result_col,
        window_words,
        min_hit_percent,
        block_bytes,
    )
    return scored_df.select("doc_id", f"{result_col}.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    result_col = temp_column_name("verdict")
    scored_df = _with_contamination(
        docs, benchmark, result_col, window_words, min_hit_percent, block_bytes
    )
    return scored_df.filter(~F.col(result_col).contaminated).drop(result_col)


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus starting at each word of each benchmark item.

    Returns ``item_id`` (as a string), ``item_word``, ``match_words``, ``doc_id`` and ``doc_word``, with
    zero-based word indices. Ties are broken by smallest ``doc_id`` (nulls last), then earliest position.
    Words with no match are omitted, and items with the same id are aggregated together.
    """
    texts_df = docs.select("doc_id", bytes_of().alias("text"))
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    schema = f"item_id string, item_word bigint, match_words bigint, doc_id {id_type}, doc_word bigint"
    blocks = broadcast_blocks(benchmark, block_bytes)
    return (
        union_all(
            [
                texts_df.mapInArrow(partial(_match_shards, block), schema)
                for block in blocks
            ]
        )
        .groupBy("item_id", "item_word")
        .agg(
            F.expr(
                "min(struct(-match_words AS lack, isnull(doc_id), doc_id, doc_word)) AS best"
            )
        )
        .selectExpr(
            "item_id",
            "item_word",
            "-best.lack AS match_words",
            "best.doc_id",
            "best.doc_word",
        )
    )


def _match_shards(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(slices, batches)):
        batch = batch.sort_by("doc_id")
        yield Shard(batch["text"], ItemBlock(*block.value)).longest_matches(
            batch["doc_id"]
        )


def _compute_hits(block: Broadcast, window_words: int) -> Column:
    hits_type = arrow_type(_HITS_SCHEMA)

    def make_matcher() -> Callable[[pa.Array], pa.Array]:
        item_block = ItemBlock(*block.value)
        return lambda texts: pa.array(
            Shard(texts, item_block).hits(window_words), hits_type
        )

    return make_slice_udf(make_matcher, _HITS_SCHEMA)(bytes_of())


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window_words: int,
    min_hit_percent: float,
    block_bytes: int,
) -> DataFrame:
    first_expr, *extra_exprs = (
        _compute_hits(block, window_words)
        for block in broadcast_blocks(benchmark, block_bytes)
    )
    hits_df = docs.withColumn(output_col, first_expr)
    if extra_exprs:
        hits_df = _merge_hits(hits_df, output_col, docs, extra_exprs)

    hits = F.col(output_col)
    n_hit = _covered_length(hits.spans)
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * hits.n_words)
    fields = {
        "n_words": hits.n_words,
        "n_hit": n_hit,
        "spans": hits.spans,
        "item_ids": hits.item_ids,
    }
    result = F.struct(
        *(value.alias(field) for field, value in fields.items()),
        contaminated.alias("contaminated"),
    )
    return hits_df.withColumn(output_col, result)


def _merge_hits(
    hits_df: DataFrame, hits_col: str, docs: DataFrame, hit_exprs: list[Column]
) -> DataFrame:
    """Merge in hits from additional blocks. Hits depend only on the text, so its digest is the join key."""
    digest_col = temp_column_name("digest")
    extra_col = temp_column_name("more")
    text_digest = F.sha2(bytes_of(), 256)
    fields = ("spans", "item_ids")
    extra_hits_df = (
        union_all(
            [
                docs.select(text_digest.alias(digest_col), expr.alias("hits"))
                for expr in hit_exprs
            ]
        )
        .filter("size(hits.spans) > 0")
        .groupBy(digest_col)
        .agg(
            F.struct(
                *(
                    F.flatten(F.collect_set(f"hits.{field}")).alias(field)
                    for field in fields
                )
            ).alias(extra_col)
        )
    )
    merged = F.col(hits_col)
    for field in fields:
        combined = F.sort_array(
            F.array_union(F.col(hits_col)[field], F.col(extra_col)[field])
        )
        merged = merged.withField(field, F.coalesce(combined, F.col(hits_col)[field]))
    joined_df = lookup_join(
        hits_df.withColumn(digest_col, text_digest), extra_hits_df, [digest_col], "left"
    )
    return joined_df.withColumn(hits_col, merged).drop(digest_col, extra_col)


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by sorted, possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc[1], span.end)
        return F.array(acc[0] + max_end - F.greatest(acc[1], span.start), max_end)

    return F.aggregate(spans, F.lit([0, 0]).cast("array<bigint>"), add_span)[0]
