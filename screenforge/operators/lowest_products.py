"""Exact top-k minimum inner product search.

The Cauchy-Schwarz inequality gives a lower bound on an item's product for a given query norm. Items are
sorted by their bound at a typical norm and split into blocks. Every query vector probes the first block, and
then only blocks whose bound could still improve its top k. Products are computed inside tasks, so a pair
is only emitted if it is in its block's top k and within the threshold set by the first block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.functions.arrays import dot, slice_batches, flatten_lists, to_matrix
from screenforge.operators.bounded import collect_bounded
from screenforge.operators.joins import lookup_join
from screenforge.operators.numbering import number_rows
from screenforge.operators.ranking import top_k
from screenforge.operators.vectors import Vectors
from screenforge.session import get_shuffle_partitions
from screenforge.storage.scratch import materialize

BLOCK_SIZE = 2048
MAX_BLOCKS = 1_000_000
# Round products so that floating-point summation order cannot break ties between equal items.
DECIMALS = 9

_RANK_ORDER = ["product", "item"]
_NO_THRESHOLD_SQL = "double('Infinity')"
_NORM_QUANTILES = (0.0, 0.02, 0.2, 0.5, 0.8, 0.98, 1.0)


def find_lowest_products(
    vectors: Vectors,
    items: DataFrame,
    excluded_pairs: DataFrame,
    k: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``item``, ``product`` and ``rank`` of the ``k`` lowest products per ``id``, breaking ties by item.

    Each string ``item`` has a ``level`` and ``slopes``, and each vector has an ``offset``. Their product
    is ``offset + level + dot(slopes, vector)``. Pairs in ``excluded_pairs`` are skipped.
    """
    queries = vectors.rows.withColumn("length", F.sqrt(dot("vector", "vector")))
    norm_grid = queries.approxQuantile("length", _NORM_QUANTILES, 0.001) or [0.0]
    items = items.withColumn("reach", F.sqrt(dot("slopes", "slopes")))
    indexed_items = number_rows(
        items.withColumn("floor", _lower_bound(np.median(norm_grid))),
        ["floor", "item"],
        "number",
    ).rows
    items = indexed_items.selectExpr(
        "*", f"number DIV {block_size} AS block", f"number % {block_size} AS slot"
    )
    exclusions = lookup_join(
        excluded_pairs, items.select("item", "block", "slot"), ["item"]
    )
    exclusions = materialize(
        exclusions.groupBy("id", "block").agg(F.collect_list("slot").alias("closed")),
        "closed",
    )
    n_partitions = get_shuffle_partitions(items.sparkSession)
    n_dims = vectors.width

    def search_block(block_queries: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        return pa.concat_tables(
            _top_k_in_block(batch, block, n_dims, k)
            for batch in slice_batches([block_queries], len(block))
        )

    def run_probes(probes: DataFrame) -> DataFrame:
        probes = probes.withColumn(
            "lane", F.expr(f"pmod(xxhash64(id), ceil(n_visits / {block_size}))")
        )
        task_keys = probes.selectExpr(
            "block AS held_block", "lane AS held_lane"
        ).distinct()
        replicated_items = lookup_join(
            task_keys, items.withColumnRenamed("block", "held_block"), ["held_block"]
        )
        return (
            probes.join(exclusions, ["id", "block"], "left")
            .repartition(n_partitions, "block", "lane")
            .groupBy("block", "lane")
            .cogroup(
                replicated_items.repartition(
                    n_partitions, "held_block", "held_lane"
                ).groupBy("held_block", "held_lane")
            )
            .applyInArrow(search_block, "id bigint, item string, product double")
        )

    initial_probes = queries.selectExpr(
        "*",
        "0L AS block",
        f"{max(vectors.size, 1)} AS n_visits",
        f"{_NO_THRESHOLD_SQL} AS to_beat",
    )
    initial_hits = materialize(run_probes(initial_probes), "first-block")
    thresholds = initial_hits.groupBy("id").agg(
        F.expr(f"IF(count(*) = {k}, max(product), NULL) AS to_beat")
    )
    queries = queries.join(thresholds, "id", "left").withColumn(
        "to_beat", F.expr(f"nvl(to_beat, {_NO_THRESHOLD_SQL})")
    )
    probes = materialize(
        _find_candidate_blocks(queries, items, np.unique(norm_grid)), "visits"
    )
    probe_counts = F.broadcast(
        probes.groupBy("block").agg(F.count("*").alias("n_visits"))
    )
    hits = (
        initial_hits
        if probes.isEmpty()
        else initial_hits.union(
            run_probes(probes.join(probe_counts, "block").join(queries, "id"))
        )
    )
    return top_k(hits, ["id"], _RANK_ORDER, k, "rank")


def _lower_bound(norm: float) -> Column:
    return F.col("level") - F.col("reach") * float(norm)


def _find_candidate_blocks(
    queries: DataFrame, items: DataFrame, norm_grid: np.ndarray
) -> DataFrame:
    """Pair each ``id`` with every ``block`` after the first that could meet its ``to_beat`` threshold.

    A block's lower bound is concave in the norm, so linear interpolation on ``norm_grid`` never overestimates it.
    """
    min_bounds = F.array([F.min(_lower_bound(norm)) for norm in norm_grid]).alias(
        "floors"
    )
    bounds_table = collect_bounded(
        items.filter("block > 0").groupBy("block").agg(min_bounds), MAX_BLOCKS, "blocks"
    )
    blocks = bounds_table["block"].to_numpy()
    lower_bounds = to_matrix(bounds_table["floors"], len(norm_grid))

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, norms, margins = (column.to_numpy() for column in batch.columns)
            for block, block_bounds in zip(blocks, lower_bounds):
                if len(
                    candidate_ids := ids[
                        np.interp(norms, norm_grid, block_bounds)
                        <= margins + 10.0**-DECIMALS
                    ]
                ):
                    yield pa.record_batch(
                        {
                            "id": candidate_ids,
                            "block": np.full(len(candidate_ids), block),
                        }
                    )

    query_margins = queries.selectExpr("id", "length", "to_beat - offset AS margin")
    return query_margins.mapInArrow(generate_candidates, "id bigint, block bigint")


def _top_k_in_block(
    queries: pa.Table, items: pa.Table, n_dims: int, k: int
) -> pa.Table:
    products = (
        to_matrix(queries["vector"], n_dims) @ to_matrix(items["slopes"], n_dims).T
    )
    products = (
        products + items["level"].to_numpy() + queries["offset"].to_numpy()[:, None]
    ).round(DECIMALS)
    rows, excluded_slots = flatten_lists(queries["closed"])
    products[rows, np.argsort(items["slot"].to_numpy())[excluded_slots]] = np.inf
    products[products > queries["to_beat"].to_numpy()[:, None]] = np.inf
    top_indices = np.argsort(products, axis=1, kind="stable")[:, :k]
    rows, ranks = np.nonzero(np.take_along_axis(products, top_indices, axis=1) < np.inf)
    top_indices = top_indices[rows, ranks]
    return pa.table(
        {
            "id": queries["id"].take(rows),
            "item": items["item"].take(top_indices),
            "product": products[rows, top_indices],
        }
    )
