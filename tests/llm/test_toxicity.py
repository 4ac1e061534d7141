import os
import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenforge.llm.queries import toxicity
from screenforge.llm.toxicity.classifier import drop_toxic, score_toxicity
from screenforge.llm.toxicity.label_model import NO_PARENT, LabelModel
from screenforge.llm.toxicity.sample import sample_labels, sample_texts
from screenforge.llm.toxicity.training import train_toxicity
from screenforge.operators.bounded import create_small_df
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, sort_rows, random_text

# Synthetic slang, so that none of it appears in the built-in lexicons.
SLANG = "grobnik snarfle blethor quaggo zibbet morgle".split()
INSULTS = "idiot stupid trash loser pathetic scum crap".split()


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def make_corpus(toxic_words, n_docs=600):
    """Generate a corpus in which every sixth document contains three of ``toxic_words``."""
    rng = random.Random(0)
    return [
        (
            n,
            " ".join(
                [random_text(n, 60, 400), *rng.sample(toxic_words, 3 * (n % 6 == 0))]
            ),
        )
        for n in range(n_docs)
    ]


def get_flagged_ids(spark, docs, classifier):
    return {
        row.doc_id
        for row in score_toxicity(make_documents_df(spark, docs), classifier).collect()
        if row.predicted
    }


@pytest.fixture(scope="module")
def training(spark):
    near_duplicates = [
        (n, f"{random_text(1, 200, 400)} harmless bystander {SLANG[0]} {SLANG[1]} {n}")
        for n in range(1000, 1200)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(300)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    edge_case_labels = [(None, 1), (1, None), (900, 0), (905, 0), (905, 1), (77777, 1)]
    return train_toxicity(
        make_documents_df(spark, make_corpus(SLANG) + near_duplicates + EDGE_CASE_DOCS),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.2
    fire_rates = np.where(
        is_toxic[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.5, 0.1],
        [0.02, 0.05, 0.1, 0.03, 0.2, 0.6],
    )
    fired = rng.random(fire_rates.shape) < fire_rates
    fired = np.column_stack([fired, fired[:, 4]])
    vote_masks = fired @ (1 << np.arange(7))
    unique_masks, counts = np.unique(vote_masks, return_counts=True)
    votes_toxic = np.arange(7) != 5
    model = LabelModel.fit(
        unique_masks, counts, np.full(len(counts), np.nan), votes_toxic
    )

    assert model.parents.tolist() == [NO_PARENT] * 6 + [4]
    assert model.prior == pytest.approx(0.2, abs=0.01)
    true_accuracies = [
        (is_toxic[fired[:, lf_index]] == votes_toxic[lf_index]).mean()
        for lf_index in range(7)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.02)
    assert ((model.posterior(vote_masks) > 0.5) == is_toxic).mean() > 0.96


def test_mined_lexicons_generalize_to_unlabelled_documents(spark, training):
    assert get_flagged_ids(spark, make_corpus(SLANG), training.classifier) == set(
        range(0, 600, 6)
    )


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark, training):
    assert (
        get_flagged_ids(spark, [(1, "harmless bystander")], training.classifier)
        == set()
    )


def test_builtin_labelling_functions_work_without_labels(spark):
    docs = make_corpus(INSULTS)
    classifier = train_toxicity(
        make_documents_df(spark, docs), make_labels_df(spark, [])
    ).classifier
    assert get_flagged_ids(spark, docs, classifier) == set(range(0, 600, 6))


def test_edge_case_rows_are_scored_and_retained_unchanged(spark, training):
    docs_df = make_documents_df(spark, [*EDGE_CASE_DOCS, (1, " ".join(SLANG).upper())])
    scores = score_toxicity(docs_df, training.classifier).collect()
    assert len(scores) == len(EDGE_CASE_DOCS) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 1) for row in scores
    )
    assert sort_rows(drop_toxic(docs_df, training.classifier).collect()) == sort_rows(
        make_documents_df(spark, EDGE_CASE_DOCS).collect()
    )


def test_sampling_respects_the_size_limit(spark):
    docs_df = make_documents_df(spark, make_corpus(SLANG) * 2)
    sample_df = sample_texts(
        docs_df, sample_labels(docs_df.withColumn("toxic", F.lit(0)), 50), 50
    )
    assert 30 < sample_df.filter("label IS NOT NULL").count() <= 50
    assert sample_df.count() <= 100


def test_classifier_trained_on_empty_input_flags_no_documents(spark):
    classifier = train_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, [])
    ).classifier
    assert score_toxicity(make_documents_df(spark, []), classifier).collect() == []
    assert get_flagged_ids(spark, EDGE_CASE_DOCS[:5], classifier) == set()


def test_toxicity_meets_precision_and_recall_thresholds_on_held_out_labels(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = (
        toxicity(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    y_pred, y_true = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert y_pred @ y_true >= 0.95 * y_pred.sum()
    # Some texts labelled toxic are so garbled that no toxic word remains, so 100% recall is not achievable.
    assert y_pred @ y_true >= 0.88 * y_true.sum()


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(Path(corpus_dir, "documents.parquet"))
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    original_scores, flipped_scores = (
        dict(toxicity(spark, path).select("doc_id", "score").collect())
        for path in (corpus_dir, tmp_path)
    )
    assert original_scores == pytest.approx(flipped_scores)
