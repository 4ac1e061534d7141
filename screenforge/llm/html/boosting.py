"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_L2_PENALTY = 1.0
_FEATURES_PER_TREE = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node 1 is the root; node ``n`` has children ``2n`` and ``2n + 1``.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes without a split.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss. ``feature_matrix`` has shape (n_features, n_samples)."""
        bin_edges = np.quantile(
            feature_matrix, np.arange(1, _N_BINS + 1) / _N_BINS, axis=1, method="lower"
        ).T
        bin_edges[:, 0], bin_edges[:, -1] = feature_matrix.min(axis=1), np.inf
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix)]
        ).astype(np.uint8)

        shape = (n_trees, 1 << depth)
        trees = cls(
            np.zeros(shape, np.int64),
            np.zeros(shape, np.float32),
            np.zeros(shape, np.float32),
        )
        log_odds = np.zeros(len(labels))
        sample_idx = np.arange(len(labels))
        rng = np.random.default_rng(0)
        for tree in range(n_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            residuals, hessians = labels - probs, probs * (1 - probs)
            sampled_features = rng.permutation(len(bins))[
                : round(_FEATURES_PER_TREE * len(bins)) + 1
            ]
            nodes = np.zeros(len(labels), np.int64)
            for n_nodes in 1 << np.arange(depth):
                feature_idx, split_bins = _find_best_splits(
                    bins[sampled_features], nodes, n_nodes, residuals, hessians
                )
                features = sampled_features[feature_idx]
                trees.features[tree, n_nodes : 2 * n_nodes] = features
                trees.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[features[nodes], sample_idx] > split_bins[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, weights, 1 << depth)
                for weights in (residuals, hessians)
            )
            trees.leaves[tree] = (
                learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
            )
            log_odds += trees.leaves[tree, nodes]
        return trees

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        n_samples = feature_matrix.shape[1]
        n_leaves = self.leaves.shape[1]
        flat_values = feature_matrix.ravel()
        sample_idx = np.arange(n_samples)
        scores = np.zeros(n_samples)
        for offsets, thresholds, leaves in zip(
            self.features * n_samples, self.thresholds, self.leaves
        ):
            nodes = np.ones(n_samples, np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes += nodes + (
                    flat_values.take(offsets.take(nodes) + sample_idx)
                    > thresholds.take(nodes)
                )
            scores += leaves.take(nodes - n_leaves)
        return scores


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child."""
    histograms = np.empty((2, n_nodes, len(bins), _N_BINS))
    for feature, feature_bins in enumerate(bins):
        flat_idx = nodes * _N_BINS + feature_bins
        for stat_idx, weights in enumerate((residuals, hessians)):
            histograms[stat_idx, :, feature] = np.bincount(
                flat_idx, weights, n_nodes * _N_BINS
            ).reshape(n_nodes, _N_BINS)
    left = histograms.cumsum(axis=3)
    scores = sum(
        residual**2 / (hessian + _L2_PENALTY)
        for residual, hessian in (left, left[..., -1:] - left)
    )
    gains = (scores - scores[..., -1:]).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _N_BINS)
    return features, np.where(gains.max(axis=1) > 1e-6, split_bins, _N_BINS - 1)
