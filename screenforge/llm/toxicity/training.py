"""Train a toxicity classifier with weak supervision.

1. Mine lexicons from the labelled texts, if any, and add them to the default labeling functions.
2. Apply the labeling functions to *every* document and fit the label model to the vote pattern counts.
3. Label a sample of the corpus with the model's posteriors and fit the linear classifier to those alone.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.llm.kernels import make_slice_udf
from screenforge.llm.toxicity.classifier import Classifier
from screenforge.llm.toxicity.label_model import LabelModel
from screenforge.llm.toxicity.sample import (
    Examples,
    collect_examples,
    sample_labels,
    sample_texts,
    select_predictive_terms,
    valid_utf8_bytes,
)
from screenforge.llm.toxicity.terms import terms_overlap
from screenforge.llm.toxicity.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    Lexicon,
    LabelingFunctionSet,
    LabelingFunction,
)
from screenforge.operators.bounded import collect_bounded
from screenforge.storage.scratch import materialize

SAMPLE_SIZE = 10_000
MAX_TERMS = 8192
MINED_LEXICONS = 8

_MAX_VOTE_PATTERNS = 1 << 22
# Lexicon mining: the decay of a toxic text's weight per selected term it contains, the cap on a stem's
# matches per text, the cost of a match in a clean text, and the minimum gain needed to select a term.
_COVERED_WEIGHT_DECAY = 0.7
_MAX_USES = 4
_FALSE_POSITIVE_COST = 1.0
_MIN_GAIN = 2.5


class TrainingResult(NamedTuple):
    """The trained classifier, with the labeling functions and label model used to train it."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    classifier: Classifier


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    sample_size: int = SAMPLE_SIZE,
    max_terms: int = MAX_TERMS,
) -> TrainingResult:
    """Train on ``docs_df`` and ``labels_df`` (``doc_id``, ``toxic``), which may label few or no documents.

    ``sample_size`` limits both the labelled documents used and the additional documents sampled to fit
    the classifier. ``max_terms`` limits the features added to the labeling functions' own terms. Null labels
    and labels with no matching document are skipped, and the sample is deduplicated by id. With no
    documents, the classifier predicts every text as non-toxic.
    """
    sampled_labels_df = sample_labels(labels_df, sample_size)
    sample_df = sample_texts(docs_df, sampled_labels_df, sample_size)
    labelled_df = sample_df.filter("label IS NOT NULL").withColumnRenamed(
        "label", "target"
    )
    lfs = LabelingFunctionSet(
        [*labeling_functions, *_mine_lexicons(labelled_df, max_terms)]
    )
    label_model = _fit_label_model(docs_df, sampled_labels_df, lfs)

    posterior_udf = make_slice_udf(
        lambda: lambda texts: pa.array(label_model.posterior(lfs.ballots(texts))),
        "double",
    )
    relabelled_df = materialize(
        sample_df.withColumn("target", posterior_udf(F.col("text"))),
        "relabelled-sample",
    )
    vocabulary = sorted(
        {*lfs.toxic_terms, *select_predictive_terms(relabelled_df, max_terms)}
    )
    classifier = Classifier.fit(
        collect_examples(relabelled_df, vocabulary), vocabulary, lfs.toxic_terms
    )
    return TrainingResult(lfs, label_model, classifier)


def _fit_label_model(
    docs_df: DataFrame, labels_df: DataFrame, lfs: LabelingFunctionSet
) -> LabelModel:
    vote_pattern_udf = make_slice_udf(
        lambda: lambda texts: pa.array(lfs.ballots(texts)), "bigint"
    )
    votes_df = docs_df.select(
        "doc_id", vote_pattern_udf(valid_utf8_bytes()).alias("ballot")
    )
    pattern_counts = (
        votes_df.join(F.broadcast(labels_df), "doc_id", "left")
        .groupBy("ballot", "label")
        .count()
    )
    pattern_counts = collect_bounded(
        pattern_counts, _MAX_VOTE_PATTERNS, "distinct ballots"
    )
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    columns = (pattern_counts[name].to_numpy() for name in ("ballot", "count", "label"))
    return LabelModel.fit(*columns, [lf.votes_toxic for lf in lfs.voters])


def _mine_lexicons(labelled_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Mine terms that predict the toxic labels, split round-robin so that several lexicons can match a text."""
    candidates = select_predictive_terms(labelled_df, max_terms)
    selected = _select_covering_terms(
        collect_examples(labelled_df, candidates), candidates
    )
    lexicons = [
        Lexicon(f"mined_{index}", selected[index::MINED_LEXICONS])
        for index in range(MINED_LEXICONS)
    ]
    return [
        *lexicons,
        Lexicon("mined_twice", selected, min_words=2),
        Lexicon("mined_often", selected, min_words=4),
    ]


def _select_covering_terms(examples: Examples, candidates: list[str]) -> list[str]:
    """Select terms by greedy set cover. Downweighting covered texts excludes terms that merely co-occur."""
    (text_indices, term_indices, counts, _), targets, weights = examples
    toxic_weights = weights * targets
    hits = np.minimum(counts, _MAX_USES)
    costs = np.bincount(
        term_indices,
        _FALSE_POSITIVE_COST * hits * (weights - toxic_weights)[text_indices],
    ).astype(float)
    selected = []
    while (
        gains := np.bincount(term_indices, hits * toxic_weights[text_indices]) - costs
    ).max(initial=0) >= _MIN_GAIN:
        costs[best_index := gains.argmax()] = np.inf
        if not any(terms_overlap(candidates[best_index], term) for term in selected):
            selected.append(candidates[best_index])
            toxic_weights[
                text_indices[term_indices == best_index]
            ] *= _COVERED_WEIGHT_DECAY
    return selected
