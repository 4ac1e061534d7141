"""A linear toxicity classifier and functions for scoring and filtering documents."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.kernels import make_slice_udf
from screenforge.llm.toxicity.label_model import sigmoid
from screenforge.llm.toxicity.sample import Examples, valid_utf8_bytes
from screenforge.llm.toxicity.terms import TermIndex, TermMatrix

THRESHOLD = 0.5

_STEPS = 400
_LEARNING_RATE = 1.0
_L1_PENALTY = 0.3
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class Classifier:
    """Logistic regression with two ``weights`` per term: one for presence and one for density."""

    vocabulary: list[str]
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, examples: Examples, vocabulary: list[str], lexicon: Collection[str]
    ) -> "Classifier":
        """Minimize cross-entropy against soft targets with elastic net regularization, using proximal AdaGrad.

        Terms in ``lexicon`` also share a weight, which generalizes to those missing from the sample. One
        non-toxic pseudo-example ensures that a model fit on no examples classifies everything as non-toxic.
        """
        matrix, targets, sample_weights = examples
        features = _compute_features(matrix)
        in_lexicon = np.isin(vocabulary, list(lexicon))

        def build_model(parameters: np.ndarray) -> "Classifier":
            term_weights, shared_weights = np.split(
                parameters[1:].reshape(2, -1), [-1], axis=1
            )
            return cls(
                vocabulary, term_weights + shared_weights * in_lexicon, parameters[0]
            )

        def compute_gradient(model: "Classifier") -> np.ndarray:
            errors = sample_weights * (model.probabilities(matrix, features) - targets)
            term_grads = np.array(
                [
                    np.bincount(matrix.terms, v * errors[matrix.texts], len(vocabulary))
                    for v in features
                ]
            )
            grads = np.column_stack([term_grads, term_grads @ in_lexicon])
            return np.append(errors.sum() + sigmoid(model.intercept), grads)

        parameters = np.zeros(2 * len(vocabulary) + 3)
        parameters[0] = np.log(
            (sample_weights @ targets + 0.1) / (sample_weights @ (1 - targets) + 1)
        )
        is_penalized = np.arange(len(parameters)) > 0
        squared_grads = 1.0
        for _ in range(_STEPS):
            grads = (
                compute_gradient(build_model(parameters))
                + _L2_PENALTY * parameters * is_penalized
            )
            squared_grads = 0.98 * squared_grads + grads**2 + 0.02
            step_sizes = _LEARNING_RATE / np.sqrt(squared_grads)
            updated = parameters - step_sizes * grads
            parameters = np.sign(updated) * np.maximum(
                np.abs(updated) - step_sizes * _L1_PENALTY * is_penalized, 0
            )
        return build_model(parameters)

    def probabilities(self, matrix: TermMatrix, features: np.ndarray) -> np.ndarray:
        contributions = (self.weights[:, matrix.terms] * features).sum(axis=0)
        return sigmoid(
            self.intercept
            + np.bincount(matrix.texts, contributions, len(matrix.n_words))
        )

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic. Each score depends only on its own text."""

        def score_texts(texts: pa.Array) -> pa.Array:
            matrix = TermIndex(texts).count(self.vocabulary)
            return pa.array(self.probabilities(matrix, _compute_features(matrix)))

        return make_slice_udf(lambda: score_texts, "double")(valid_utf8_bytes())


def score_toxicity(
    docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or empty text scores the same as text with no predictive terms. No shuffle is required.
    """
    scored = docs.select("doc_id", classifier.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(classifier.score() < threshold)


def _compute_features(matrix: TermMatrix) -> np.ndarray:
    """Compute the presence (always 1) and density features for each matrix entry.

    Density is the term count divided by a square-root length normalizer that equals 1 at 50 words.
    """
    density = matrix.counts / np.sqrt(matrix.n_words[matrix.texts] / 100 + 0.5)
    return np.stack([np.ones(len(density)), density])
