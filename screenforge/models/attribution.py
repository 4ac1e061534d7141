"""Feature attribution for the drug response model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenforge.models.features import EXPRESSION_AXES, FEATURE_KINDS, Features, Terms
from screenforge.models.layered import (
    DRUG_FEATURES,
    DRUG_SLOPES,
    SAMPLE_FEATURES,
    SETTING_LEVELS,
)
from screenforge.models.response_models import SplitTraining
from screenforge.operators.bounded import create_small_df
from screenforge.operators.joins import union_all
from screenforge.plans.genes import gene_symbols
from screenforge.plans.splits import TRAIN, SplitOptions
from screenforge.sources.screens import Screens, TableSource


def compute_feature_attribution(
    spark: SparkSession, tables: TableSource, *, expression_axes: int = EXPRESSION_AXES
) -> DataFrame:
    """Rank genes, alterations and fragments by importance in each dataset's mixed-set model.

    The model is linear in each feature, so a feature's exact contribution to a prediction is its weight times
    its deviation from the mean. ``importance`` is the typical magnitude of that contribution over the training
    rows, in AUC units. ``weight`` is the mean change in AUC per unit; negative values mean higher sensitivity.
    """
    screens = Screens.open(spark, tables)
    options = SplitOptions("mixed-set", num_splits=1)
    training = SplitTraining.of(screens, options, FEATURE_KINDS, expression_axes)
    fits = training.fit(
        [SETTING_LEVELS, DRUG_FEATURES, SAMPLE_FEATURES, DRUG_SLOPES]
    ).fits
    train_df = training.labels.filter(f"parts[0] = {TRAIN}")
    features = training.features

    term_effects = [
        _compute_term_effects(
            train_df,
            layer.key,
            features.terms[layer.key],
            fits[layer.name].coefficients[:, 0, 0],
        )
        for layer in (DRUG_FEATURES, SAMPLE_FEATURES)
    ]
    shared_slopes = fits[SAMPLE_FEATURES.name].coefficients[
        :, 0, 0, features.design("sample_id").n_terms : -1
    ]
    slope_moments = _compute_slope_moments(
        train_df, shared_slopes, fits[DRUG_SLOPES.name].effects
    )
    entrez_id_sql = (
        "IF(kind = 'fragment', NULL, bigint(substring_index(feature, ' ', 1)))"
    )
    rank_window = Window.partitionBy("dataset").orderBy(
        F.desc("importance"), "kind", "feature"
    )
    return (
        union_all(
            [*term_effects, _compute_gene_effects(spark, slope_moments, features)]
        )
        .withColumn("dataset", screens.catalog.name_of("model"))
        .withColumns(
            {
                "entrez_id": F.expr(entrez_id_sql),
                "importance_rank": F.row_number().over(rank_window),
            }
        )
        .join(gene_symbols(screens), "entrez_id", "left")
        .select(
            "dataset",
            "importance_rank",
            "kind",
            "feature",
            "gene_symbol",
            "weight",
            "importance",
        )
    )


def _compute_term_effects(
    train_df: DataFrame, key: str, terms: Terms, coefficients: np.ndarray
) -> DataFrame:
    """Compute the weight and importance of every term that occurs in a model's training rows."""
    model_indices, column_indices = np.indices(coefficients.shape, np.int32).reshape(
        2, -1
    )
    weights = pa.table(
        {
            "model": model_indices,
            "column": column_indices,
            "coefficient": coefficients.ravel(),
        }
    )
    row_counts = train_df.groupBy("model").agg(F.count("*").alias("size"))
    return (
        train_df.groupBy("model", F.col(key).alias("id"))
        .count()
        .join(terms.rows, "id")
        .select("model", "count", F.explode("columns").alias("column"))
        .groupBy("model", "column")
        .agg(F.sum("count").alias("count"))
        .join(F.broadcast(row_counts), "model")
        .join(train_df.sparkSession.createDataFrame(weights), ["model", "column"])
        .join(terms.dictionary, "column")
        .selectExpr(
            "model",
            "kind",
            "term AS feature",
            "coefficient * value AS weight",
            "abs(coefficient * value) * sqrt(count / size * (1 - count / size)) AS importance",
        )
    )


def _compute_slope_moments(
    train_df: DataFrame, shared_slopes: np.ndarray, drug_effects: DataFrame
) -> dict[int, np.ndarray]:
    """Compute each model's second-moment matrix of ``[1, *drug_slopes]`` over its training rows."""
    n_dims = 1 + shared_slopes.shape[1]
    shared_df = create_small_df(
        train_df.sparkSession,
        enumerate(shared_slopes),
        "model int, common array<double>",
    )
    slope_exprs = [f"common[{axis - 1}] + weights[{axis}]" for axis in range(1, n_dims)]
    moments_df = (
        train_df.groupBy("model", "drug_id")
        .count()
        .join(drug_effects, ["model", "drug_id"])
        .join(shared_df, "model")
        .selectExpr(
            "model", "count", f"array({', '.join(['1D', *slope_exprs])}) AS slopes"
        )
        .selectExpr("*", "posexplode(slopes) AS (i, a)")
        .selectExpr("*", "posexplode(slopes) AS (j, b)")
        .groupBy("model", "i", "j")
        .agg(F.expr("sum(count * a * b) / sum(count)"))
    )
    moments = {}
    for model, i, j, moment in moments_df.collect():
        moments.setdefault(model, np.zeros((n_dims, n_dims)))[i, j] = moment
    return moments


def _compute_gene_effects(
    spark: SparkSession, slope_moments: dict[int, np.ndarray], features: Features
) -> DataFrame:
    """Project the expression-axis slopes back onto genes using their loadings."""
    genes = features.profiles.genes
    loadings = features.profiles.loadings
    effects = []
    for model, moments in slope_moments.items():
        mean_square = ((loadings @ moments[1:, 1:]) * loadings).sum(axis=1).clip(0)
        importance = np.sqrt(mean_square * genes.values("variance"))
        for entrez_id, *metrics in zip(
            genes.values("entrez_id"), loadings @ moments[0, 1:], importance
        ):
            effects.append((model, "expression", str(entrez_id), *metrics))
    schema = "model int, kind string, feature string, weight double, importance double"
    return create_small_df(spark, effects, schema)
