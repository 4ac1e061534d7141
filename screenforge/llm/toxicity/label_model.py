"""Generative label model that converts labeling function (LF) votes into toxicity probabilities.

Votes are generated from a latent class. Each LF's firing rate depends on that class, which models its
accuracy, and on at most one other LF, which models correlations so that redundant LFs are not double
counted. The dependencies form a Chow-Liu forest. The model is fitted by expectation-maximisation (EM) on
the counts of distinct vote patterns, so the cost of fitting does not depend on the corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NO_PARENT = -1

# Known labels anchor the latent class to toxicity. They are upweighted so that the unlabelled corpus,
# whatever its size, has the weight of at most this many labelled examples.
_CORPUS_EFFECTIVE_SAMPLE_SIZE = 1000
_STRUCTURE_PASSES = 3
_MAX_STEPS = 300
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. ``rates[class, lf, parent_vote]`` is an LF's firing probability; class 1 is toxic."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_patterns: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        votes_toxic: Sequence[bool],
    ) -> "LabelModel":
        """Fit to distinct ``vote_patterns`` and their ``counts``. ``labels`` is NaN where the class is unknown.

        Posteriors are initialised by majority vote. Each pass learns the dependencies that the current
        posteriors do not explain, then runs EM with that structure. This can make an edge self-reinforcing,
        so a final pass refits without each edge and prunes it if its gain is below the BIC penalty.
        """
        votes_toxic = np.array(votes_toxic, bool)
        votes = _unpack_votes(vote_patterns, len(votes_toxic))
        unlabelled = np.isnan(labels)
        counts = counts * np.where(
            unlabelled,
            1,
            max(1, counts[unlabelled].sum() / _CORPUS_EFFECTIVE_SAMPLE_SIZE),
        )

        def run_em(
            parents: np.ndarray, p_toxic: np.ndarray
        ) -> tuple["LabelModel", np.ndarray, float]:
            """Run EM with fixed dependencies and return the model, posteriors and log-likelihood."""
            for _ in range(_MAX_STEPS):
                model = cls._estimate(
                    votes, _class_weights(p_toxic, counts), parents, votes_toxic
                )
                logp_clean, logp_toxic = model._log_joint(votes)
                prev_p_toxic = p_toxic
                p_toxic = np.where(unlabelled, sigmoid(logp_toxic - logp_clean), labels)
                if np.abs(p_toxic - prev_p_toxic) @ counts <= _TOLERANCE * counts.sum():
                    break
            logp_labelled = p_toxic * logp_toxic + (1 - p_toxic) * logp_clean
            return (
                model,
                p_toxic,
                np.where(
                    unlabelled, np.logaddexp(logp_clean, logp_toxic), logp_labelled
                )
                @ counts,
            )

        p_toxic = np.where(
            unlabelled, np.clip(votes @ np.where(votes_toxic, 0.5, -0.5), 0, 1), labels
        )
        for _ in range(_STRUCTURE_PASSES):
            model, p_toxic, log_lik = run_em(
                _learn_dependency_forest(votes, _class_weights(p_toxic, counts)),
                p_toxic,
            )
        for lf_index in np.flatnonzero(model.parents != NO_PARENT):
            pruned_fit = run_em(
                np.where(
                    np.arange(len(votes_toxic)) == lf_index, NO_PARENT, model.parents
                ),
                p_toxic,
            )
            if log_lik - pruned_fit[-1] < _bic_edge_penalty(counts):
                model, p_toxic, log_lik = pruned_fit
        return model

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote pattern."""
        logp_clean, logp_toxic = self._log_joint(
            _unpack_votes(vote_patterns, len(self.parents))
        )
        return sigmoid(logp_toxic - logp_clean)

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        rates = self.rates[
            :, np.arange(len(self.parents)), _get_parent_votes(votes, self.parents)
        ]
        return np.log([[1 - self.prior], [self.prior]]) + np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)

    @classmethod
    def _estimate(cls, votes, weights, parents, votes_toxic) -> "LabelModel":
        """Estimate the parameters (M-step), smoothing each toward a coarser estimate with one pseudo-count."""
        class_sizes = weights.sum(axis=1)
        vote_counts = weights @ votes
        overall_rates = (vote_counts.sum(axis=0) + 0.5) / (class_sizes.sum() + 1)
        class_rates = (vote_counts + overall_rates) / (class_sizes[:, None] + 1)
        parent_votes = _get_parent_votes(votes, parents)
        rates = [
            (weights @ (votes * parent_mask) + class_rates)
            / (weights @ parent_mask + 1)
            for parent_mask in (1 - parent_votes, parent_votes)
        ]
        accuracies = (np.where(votes_toxic, vote_counts[1], vote_counts[0]) + 0.5) / (
            vote_counts.sum(axis=0) + 1
        )
        return cls(
            (class_sizes[1] + 0.1) / (class_sizes.sum() + 1),
            parents,
            np.stack(rates, axis=2),
            accuracies,
        )


def _unpack_votes(vote_patterns: np.ndarray, n_lfs: int) -> np.ndarray:
    return (vote_patterns[:, None] >> np.arange(n_lfs) & 1).astype(np.int8)


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == NO_PARENT, 0, votes[:, parents])


def _class_weights(p_toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.stack([1 - p_toxic, p_toxic]) * counts


def _bic_edge_penalty(counts: np.ndarray) -> float:
    """Return the Bayesian information criterion (BIC) penalty for the two parameters that an edge adds."""
    return np.log(counts.sum() + 2)


def _learn_dependency_forest(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Find each LF's parent with Prim's algorithm, scoring edges by penalised within-class log-likelihood gain."""
    n_lfs = votes.shape[1]
    gains = np.full((n_lfs, n_lfs), -_bic_edge_penalty(weights))
    for weight in weights:
        for left_mask in (votes, 1 - votes):
            for right_mask in (votes, 1 - votes):
                joint_counts = (left_mask.T * weight) @ right_mask
                expected_counts = np.outer(weight @ left_mask, weight @ right_mask) / (
                    weight.sum() + 1e-12
                )
                gains += joint_counts * np.log(
                    (joint_counts + 1e-12) / (expected_counts + 1e-12)
                )

    parents = np.full(n_lfs, NO_PARENT)
    best_gains = np.zeros(n_lfs)
    visited = np.zeros(n_lfs, bool)
    for _ in range(n_lfs):
        lf_index = np.argmax(np.where(visited, -1, best_gains))
        visited[lf_index] = True
        improves = ~visited & (gains[lf_index] > best_gains)
        parents[improves], best_gains[improves] = lf_index, gains[lf_index, improves]
    return parents
