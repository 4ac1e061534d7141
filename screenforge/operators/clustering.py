"""Deterministic k-means clustering that does not depend on how the input is partitioned.

A single initialization, as in MLlib, often ends with two centroids in one cluster and none in another. This
implementation first builds many small clusters and then merges them using Ward's criterion.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.errors import NotConvergedError
from screenforge.functions.arrays import squared_distances
from screenforge.operators.vectors import Vectors

SEEDS_PER_CLUSTER = 8
MAX_ITERATIONS = 100

# Clustering has converged when at most this fraction of the vectors is closer to another cluster's mean.
MAX_REASSIGNED_FRACTION = 0.01


def k_means(vectors: Vectors, k: int, typical_norm: float, seed: int = 0) -> DataFrame:
    """Return each ``id`` with its ``cluster`` and its ``squared_distance`` to that cluster's exact mean.

    Missing clusters are reseeded with the vector farthest from its cluster mean, so all ``k`` are used if there
    are that many distinct vectors. Raises ``NotConvergedError`` if the clustering does not converge.
    """
    if vectors.size == 0:
        return vectors.rows.selectExpr("id", "0 AS cluster", "0D AS squared_distance")
    _, seeds = vectors.pick(SEEDS_PER_CLUSTER * k, seed)
    initial_centroids, *_ = _lloyd_step(vectors, seeds, seeds)
    initial_means, sizes, _ = _lloyd_step(vectors, initial_centroids, seeds)
    centroids, means = _refine_centroids(
        vectors, _merge_clusters(initial_means, sizes, k)
    )
    for _ in range(2 * k):
        if len(centroids) == k:
            break
        assignments = _assign_clusters(vectors, centroids, means, ("id", "vector"))
        farthest = assignments.orderBy(F.desc("squared_distance"), "id").first()
        if farthest.squared_distance <= (1e-9 * typical_norm) ** 2:
            break
        centroids, means = _refine_centroids(
            vectors, np.vstack([means, farthest.vector])
        )
    return _assign_clusters(vectors, centroids, means, ("id",))


def _lloyd_step(
    vectors: Vectors, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one Lloyd iteration; return cluster means, sizes and the reassignment count since ``prev_centroids``."""

    def compute_partial_sums(batch: np.ndarray) -> np.ndarray:
        labels, prev_labels = (
            squared_distances(batch, c).argmin(axis=1)
            for c in (centroids, prev_centroids)
        )
        sums = np.zeros((len(centroids), batch.shape[1] + 2))
        np.add.at(
            sums,
            labels,
            np.column_stack(
                [batch - centroids[labels], np.ones(len(batch)), labels != prev_labels]
            ),
        )
        return sums

    totals = vectors.total(compute_partial_sums)
    sizes, reassigned_counts = totals[:, -2:].round().astype(np.int64).T
    return (
        centroids + totals[:, :-2] / np.maximum(sizes, 1)[:, None],
        sizes,
        reassigned_counts.sum(),
    )


def _merge_clusters(means: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Repeatedly merge the two clusters with the lowest Ward cost until at most ``k`` remain."""
    means = means[sizes > 0]
    sizes = sizes[sizes > 0].astype(float)
    while len(means) > k:
        costs = squared_distances(means, means) / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        pair = sorted(np.unravel_index(costs.argmin(), costs.shape))
        means[pair[0]] = np.average(means[pair], axis=0, weights=sizes[pair])
        sizes[pair[0]] = sizes[pair].sum()
        means = np.delete(means, pair[1], axis=0)
        sizes = np.delete(sizes, pair[1])
    return means


def _refine_centroids(
    vectors: Vectors, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations to convergence and return the centroids and means of the non-empty clusters."""
    means, sizes, _ = _lloyd_step(vectors, centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        centroids = centroids[sizes > 0]
        means = means[sizes > 0]
        next_means, sizes, n_reassigned = _lloyd_step(vectors, means, centroids)
        if n_reassigned <= MAX_REASSIGNED_FRACTION * vectors.size:
            return centroids, means
        centroids, means = means, next_means
    raise NotConvergedError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _assign_clusters(
    vectors: Vectors, centroids: np.ndarray, means: np.ndarray, keep_cols: tuple
) -> DataFrame:
    def assign_batch(batch: np.ndarray) -> tuple:
        labels = squared_distances(batch, centroids).argmin(axis=1)
        return labels.astype(np.int32), ((batch - means[labels]) ** 2).sum(axis=1)

    return vectors.map(assign_batch, "cluster int, squared_distance double", keep_cols)
