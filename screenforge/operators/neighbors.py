"""Approximate nearest neighbor search using a hierarchical k-means tree.

Vectors are indexed in the leaf cells, and each query probes only its nearest cells. Queries traverse the
tree using a low-dimensional projection, so the cost per query grows only with tree depth. Centroids are
stored as DataFrames and never collected, so cell size is independent of the number of vectors. Nearby
cells are grouped into a *pack*, so a query vector is shuffled once per pack rather than once per cell.

The number of cells to probe depends on the data, so it is tuned empirically: one scan finds the exact
neighbors of a few hundred sample queries, and the search is widened until it meets the target recall.
See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data", TPAMI 2014.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.functions.arrays import (
    iter_key_group_chunks,
    squared_distances,
    flatten_lists,
    to_lists,
    to_matrix,
)
from screenforge.operators.bounded import create_small_df
from screenforge.operators.joins import LookupTable, union_all
from screenforge.operators.ranking import top_k
from screenforge.operators.vectors import Vectors
from screenforge.session import get_shuffle_partitions
from screenforge.storage.scratch import materialize

_MATCH_SCHEMA = "id bigint, other bigint, distance double"
_DISTANCE_ORDER = ["distance", "other"]
_TASK_KEY = ["pack", "row", "column"]
_SKETCH_SAMPLE_SIZE = 512
_SAMPLES_PER_CENTROID = 64
_LLOYD_ITERATIONS = 8
_SIDES_PER_PACK = 8


@dataclass(frozen=True)
class SearchSettings:
    """Target recall and partitioning settings for the neighbor search."""

    recall: float = 0.97
    n_trials: int = 200
    cell_size: int = 1024
    min_cells: int = 16
    max_branches: int = 256
    sketch_width: int = 32
    # Maximum number of vectors on each side (query and indexed) of one distance computation.
    task_side: int = 4096
    # Approximate number of indexed vector elements per pack. A task holds one pack in memory.
    pack_entries: int = 6_000_000

    def cells_per_pack(self, cell_size: int, dim: int) -> int:
        """Return the number of cells per pack, capped so low-dimensional vectors still yield tasks for all cores."""
        return max(
            min(self.pack_entries // max(dim, 1), _SIDES_PER_PACK * self.task_side)
            // cell_size,
            1,
        )


@dataclass(frozen=True)
class CellTree:
    """Hierarchical k-means index.

    ``centres`` holds each level's centroids with their ``id`` and parent ``cell``. ``homes`` maps each
    indexed ``id`` to its leaf ``cell``.
    """

    centres: list[DataFrame]
    homes: DataFrame
    projection: np.ndarray
    settings: SearchSettings

    @classmethod
    def of(
        cls, indexed: Vectors, min_members: int, settings: SearchSettings
    ) -> "CellTree":
        """Build the tree by clustering a bounded sample of each cell, then assigning all members to child cells."""
        _, sample = indexed.pick(_SKETCH_SAMPLE_SIZE)
        projection = (
            np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
            .Vh[: settings.sketch_width]
            .T
        )
        n_cells = max(settings.min_cells, ceil(indexed.size / settings.cell_size), 2)
        depth = ceil(log(n_cells, settings.max_branches))
        n_branches = ceil(n_cells ** (1 / depth))
        dim = projection.shape[1]
        per_pack = settings.cells_per_pack(settings.cell_size, indexed.width)
        # Align cell IDs so that each parent's children start on a pack boundary.
        stride = per_pack * ceil(n_branches / per_pack)

        def split_cell(key: tuple, members: pa.Table) -> pa.Table:
            centroids = _fit_local_centroids(
                to_matrix(members.sort_by("draw")["vector"], dim),
                n_branches,
                min_members,
            )
            parents = np.full(len(centroids), key[0].as_py())
            ids = parents * stride + np.arange(len(centroids))
            return pa.table(
                {
                    "id": ids,
                    "vector": to_lists(_order_by_locality(centroids, per_pack)),
                    "cell": parents,
                }
            )

        projected = _project_vectors(indexed, projection)
        assignments = _assign_root_cell(projected)
        levels = []
        for _ in range(depth):
            members = projected.join(assignments, "id")
            sampled = top_k(
                members,
                ["cell"],
                [F.xxhash64("id"), "id"],
                n_branches * _SAMPLES_PER_CENTROID,
                "draw",
            )
            centroids = sampled.groupBy("cell").applyInArrow(
                split_cell, "id bigint, vector array<double>, cell bigint"
            )
            levels.append(materialize(centroids, "centres"))
            assignments = _nearest_cells(
                projected, assignments, levels[-1], 1, dim, settings
            ).drop("rank")
        return cls(levels, assignments, projection, settings)

    def route(self, vectors: Vectors, beam_width: int, n_probes: int) -> DataFrame:
        """Use beam search to find the ``n_probes`` nearest leaf cells for each ``id``, with their ``rank``."""
        projected = _project_vectors(vectors, self.projection)
        probes = _assign_root_cell(projected)
        probe_counts = [beam_width] * (len(self.centres) - 1) + [n_probes]
        for centroids, k in zip(self.centres, probe_counts):
            probes = _nearest_cells(
                projected, probes, centroids, k, self.projection.shape[1], self.settings
            )
        return probes


def nearest_neighbors(
    vectors: Vectors, k: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``k`` approximate nearest neighbors (``other``) per ``id``, with exact ``distance`` and ``rank``."""
    if vectors.size < 2:
        return create_small_df(
            vectors.rows.sparkSession, [], f"{_MATCH_SCHEMA}, rank int"
        )
    probes, indexed = plan_search(vectors, k, settings)
    tasks = build_search_tasks(
        vectors.rows, probes, indexed, settings.cell_size, vectors.width, settings
    )
    matches = _knn_in_cells(tasks, k + 1, vectors.width, settings)
    return top_k(matches.filter("id != other"), ["id"], _DISTANCE_ORDER, k, "rank")


def plan_search(
    vectors: Vectors, k: int, settings: SearchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the query IDs that probe each ``cell`` and the vectors indexed in it.

    Every cell contains more than ``k`` vectors, provided the input has that many.
    """
    # A query needs at most k duplicates of a vector besides itself, so don't index any more than that.
    indexed = top_k(vectors.rows, [F.xxhash64("vector")], ["id"], k + 1, "copy").drop(
        "copy"
    )
    indexed = replace(vectors, rows=materialize(indexed, "filed-vectors"))
    tree = CellTree.of(indexed, k + 1, settings)
    probes = tree.route(vectors, *_tune_search_for_recall(vectors, indexed, tree, k))
    return probes, indexed.rows.join(tree.homes, "id")


def build_search_tasks(
    vectors: DataFrame,
    probes: DataFrame,
    indexed: DataFrame,
    cell_size: int,
    dim: int,
    settings: SearchSettings,
) -> DataFrame:
    """Partition indexed and query vectors into search tasks.

    Within a task, the pack's indexed vectors sort first, followed by the queries (flagged ``seeking``)
    with the ``cells`` they probe. A skewed pack is split into a grid of tasks, and each vector is
    replicated across one row or column of that grid.
    """
    per_pack = settings.cells_per_pack(cell_size, dim)
    pack = F.expr(f"cell DIV {per_pack} AS pack")
    pack_probes = (
        probes.repartition("id")
        .groupBy("id", pack)
        .agg(F.collect_list("cell").alias("cells"))
    )
    pack_probes = materialize(pack_probes, "pack-visits")
    indexed = indexed.select("id", "vector", "cell", pack)

    # Queries are streamed rather than held in memory, so a task can take more queries than indexed vectors.
    max_indexed = max(settings.task_side, 2 * per_pack * cell_size)
    sides = union_all(
        [
            pack_probes.selectExpr("pack", "1 AS rows"),
            indexed.selectExpr("pack", "1 AS columns"),
        ]
    )
    grid_exprs = [
        f"ceil(sum(rows) / {2 * max_indexed}) AS n_rows",
        f"ceil(sum(columns) / {max_indexed}) AS n_columns",
    ]
    grids = LookupTable.of(
        sides.groupBy("pack").agg(*map(F.expr, grid_exprs)).dropna(), ["pack"]
    )
    n_tasks = grids.entries.selectExpr("sum(n_rows * n_columns)").first()[0] or 0

    queries = _replicate_across_grid(
        vectors.join(pack_probes, "id"), grids, own="row", across="column"
    )
    return (
        union_all(
            [
                queries,
                _replicate_across_grid(indexed, grids, own="column", across="row"),
            ]
        )
        .repartition(
            max(get_shuffle_partitions(vectors.sparkSession), 2 * n_tasks), *_TASK_KEY
        )
        .sortWithinPartitions(*_TASK_KEY, F.asc_nulls_last("cell"), "id")
        .select(
            *_TASK_KEY,
            F.isnull("cell").alias("seeking"),
            "id",
            "vector",
            "cells",
            F.expr("nvl(cell, -1) AS cell"),
        )
    )


def _tune_search_for_recall(
    vectors: Vectors, indexed: Vectors, tree: CellTree, k: int
) -> tuple[int, int]:
    """Return the beam width and probe count that reach the target recall on a sample of queries."""
    trial_ids, points = vectors.pick(tree.settings.n_trials, seed=1)
    dim = vectors.width
    trials = vectors.rows.sparkSession.createDataFrame(
        pa.table({"id": trial_ids, "vector": to_lists(points)})
    )

    def find_exact_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _brute_force_knn(
                    trial_ids, points, *_to_ids_and_matrix(batch, dim), k + 1
                )
            )

    exact = indexed.rows.mapInArrow(find_exact_neighbors, _MATCH_SCHEMA).filter(
        "id != other"
    )
    leaves = tree.homes.withColumnRenamed("id", "other")
    expected = (
        top_k(exact, ["id"], _DISTANCE_ORDER, k, "place")
        .join(leaves, "other")
        .select("id", "cell")
        .collect()
    )
    beam_width = tree.settings.min_cells
    while True:
        probes = tree.route(
            Vectors(trials, len(points), dim), beam_width, beam_width
        ).collect()
        ranks = {(probe.id, probe.cell): probe.rank for probe in probes}
        n_probes = np.quantile(
            [ranks.get(pair, np.inf) for pair in expected],
            tree.settings.recall,
            method="higher",
        )
        if n_probes <= beam_width:
            return beam_width, int(n_probes)
        beam_width *= 4


def _project_vectors(vectors: Vectors, projection: np.ndarray) -> DataFrame:
    return materialize(
        vectors.map(lambda batch: (batch @ projection,), "vector array<double>"),
        "sketches",
    )


def _assign_root_cell(projected: DataFrame) -> DataFrame:
    return projected.selectExpr("id", "0L AS cell")


def _fit_local_centroids(
    points: np.ndarray, n_clusters: int, min_members: int
) -> np.ndarray:
    """Run Lloyd's algorithm and drop clusters smaller than ``min_members``, always keeping the largest."""
    centroids = points[: max(min(n_clusters, len(points) // (2 * min_members)), 1)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    sizes = np.bincount(
        squared_distances(points, centroids).argmin(axis=1), minlength=len(centroids)
    )
    return centroids[(sizes >= min_members) | (np.arange(len(sizes)) == sizes.argmax())]


def _order_by_locality(centroids: np.ndarray, per_pack: int) -> np.ndarray:
    """Order centroids by recursive bisection along the principal axis, so each pack contains nearby ones."""
    if len(centroids) <= per_pack or not centroids.size:
        return centroids
    axis = np.linalg.svd(centroids - centroids.mean(axis=0), full_matrices=False).Vh[0]
    halves = np.split(
        centroids[np.argsort(centroids @ axis)],
        [ceil(len(centroids) / per_pack) // 2 * per_pack],
    )
    return np.vstack([_order_by_locality(half, per_pack) for half in halves])


def _nearest_cells(
    projected: DataFrame,
    probes: DataFrame,
    centroids: DataFrame,
    k: int,
    dim: int,
    settings: SearchSettings,
) -> DataFrame:
    tasks = build_search_tasks(
        projected, probes, centroids, settings.max_branches, dim, settings
    )
    matches = top_k(
        _knn_in_cells(tasks, k, dim, settings), ["id"], _DISTANCE_ORDER, k, "rank"
    )
    return materialize(matches.selectExpr("id", "other AS cell", "rank"), "visits")


def _knn_in_cells(
    tasks: DataFrame, k: int, dim: int, settings: SearchSettings
) -> DataFrame:
    """Find each query's ``k`` nearest vectors in its probed cells, for each task from ``build_search_tasks``."""
    max_rows = settings.task_side

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + max_rows]
            for batch in batches
            for start in range(0, len(batch), max_rows)
        )
        chunks = iter_key_group_chunks(slices, [*_TASK_KEY, "seeking", "cell"])
        for _, task_chunks in groupby(chunks, lambda chunk: chunk[0][: len(_TASK_KEY)]):
            indexed_cells = []
            for (*_, is_query, cell), rows in task_chunks:
                if not is_query:
                    indexed_cells.append((cell, *_to_ids_and_matrix(rows, dim)))
                else:
                    yield pa.record_batch(_knn_in_pack(rows, indexed_cells, k, dim))

    return tasks.mapInArrow(search_partition, _MATCH_SCHEMA)


def _knn_in_pack(
    queries: pa.RecordBatch, indexed_cells: list[tuple], k: int, dim: int
) -> dict[str, np.ndarray]:
    (ids, points), (query_rows, probed_cells) = _to_ids_and_matrix(
        queries, dim
    ), flatten_lists(queries["cells"])
    neighbor_ids = np.zeros((len(ids), k), np.int64)
    distances = np.zeros((len(ids), k))
    is_empty = np.ones(neighbor_ids.shape, bool)
    for cell, *members in indexed_cells:
        query_idx = query_rows[probed_cells == cell]
        if len(query_idx):
            matches = _brute_force_knn(ids[query_idx], points[query_idx], *members, k)
            columns = (
                matches["other"],
                matches["distance"],
                np.zeros(len(matches["id"]), bool),
            )
            best = (neighbor_ids, distances, is_empty)
            merged = [
                np.hstack([old[query_idx], new.reshape(-1, len(query_idx)).T])
                for old, new in zip(best, columns)
            ]
            order = np.lexsort(merged)[:, :k]
            for old, candidates in zip(best, merged):
                old[query_idx] = np.take_along_axis(candidates, order, axis=1)
    rows, ranks = np.nonzero(~is_empty)
    return {
        "id": ids[rows],
        "other": neighbor_ids[rows, ranks],
        "distance": distances[rows, ranks],
    }


def _replicate_across_grid(
    df: DataFrame, grids: LookupTable, own: str, across: str
) -> DataFrame:
    """Hash each row to a position on the ``own`` axis of its pack's task grid and replicate it along ``across``."""
    return grids.join_to(df, salt_by=["id"]).selectExpr(
        *df.columns,
        f"pmod(xxhash64(id), n_{own}s) AS {own}",
        f"explode(sequence(0, n_{across}s - 1)) AS {across}",
    )


def _brute_force_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> dict[str, np.ndarray]:
    k = min(k, len(candidates))
    nearest = np.argpartition(squared_distances(queries, candidates), k - 1, axis=1)[
        :, :k
    ]
    distances = [
        np.linalg.norm(queries - candidates[indices], axis=1) for indices in nearest.T
    ]
    return {
        "id": np.tile(query_ids, k),
        "other": candidate_ids[nearest.T.ravel()],
        "distance": np.ravel(distances),
    }


def _to_ids_and_matrix(
    batch: pa.Table | pa.RecordBatch, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    return batch["id"].to_numpy(), to_matrix(batch["vector"], dim)
