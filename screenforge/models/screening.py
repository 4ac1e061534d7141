"""Top-k recommendations of untested drugs for each sample."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.arrays import dot
from screenforge.models.features import EXPRESSION_AXES, FEATURE_KINDS, Features
from screenforge.models.layered import (
    DRUG_FEATURES,
    DRUG_SLOPES,
    SAMPLE_FEATURES,
    SAMPLE_LEVELS,
    FeatureLayer,
    LayeredModel,
    weigh_features,
    with_design,
)
from screenforge.operators.bounded import create_small_df
from screenforge.operators.joins import HotKeys, lookup_join
from screenforge.operators.lowest_products import DECIMALS, find_lowest_products
from screenforge.operators.vectors import Vectors
from screenforge.plans.drugs import drug_structures
from screenforge.plans.omics import measured_samples
from screenforge.plans.scores import auc_readings
from screenforge.plans.splits import TRAIN
from screenforge.session import run_concurrently
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize

TRAINING_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)

_RECOMMENDATION_SCHEMA = "sample_id bigint, drug_id string, drug_rank int, predicted double, later_score double"


def rank_untested_drugs(
    spark: SparkSession,
    tables: TableSource,
    *,
    k: int = 10,
    cutoff: datetime = TRAINING_CUTOFF,
    expression_axes: int = EXPRESSION_AXES,
) -> DataFrame:
    """Recommend the top ``k`` untested drugs per sample and backtest the model on a temporal holdout.

    One model is trained on the scores received from all datasets before ``cutoff``. Candidates are pairs with
    no training score whose sample has expression data and whose drug has a structure. A candidate is
    returned if it has a ``drug_rank`` (by ascending ``predicted`` AUC, then id) or a ``later_score``.
    Predictions are not clipped at 0, which avoids ties among the strongest candidates.
    """
    screens = Screens.open(spark, tables)
    is_before_cutoff = F.col("received_at") < cutoff
    scores = materialize(
        auc_readings(screens.listed("experiments", "received_at"))
        .groupBy(F.col("sample_id").alias("id"), F.col("drug_id").alias("item"))
        .agg(
            F.avg(F.when(is_before_cutoff, F.col("reading"))).alias("auc"),
            F.avg(F.when(~is_before_cutoff, F.col("reading"))).alias("later_score"),
        ),
        "scores",
    )
    train_df = scores.filter("auc IS NOT NULL")
    holdout_df = scores.filter("auc IS NULL")
    if train_df.isEmpty():
        return create_small_df(spark, [], _RECOMMENDATION_SCHEMA)

    samples, drugs = _fit_model_factors(
        screens, train_df, Features.of(screens, FEATURE_KINDS, expression_axes)
    )
    prediction = F.round(
        dot("vector", "slopes") + F.col("level") + F.col("offset"), DECIMALS
    )
    eval_df = lookup_join(
        lookup_join(holdout_df, samples.rows, ["id"]),
        drugs,
        ["item"],
        hot_keys=HotKeys(holdout_df),
    )
    return (
        find_lowest_products(samples, drugs, train_df.select("id", "item"), k)
        .join(
            eval_df.select("id", "item", prediction.alias("estimate"), "later_score"),
            ["id", "item"],
            "full",
        )
        .withColumn("predicted", F.coalesce("product", "estimate"))
        .selectExpr(
            "id AS sample_id",
            "item AS drug_id",
            "rank AS drug_rank",
            "predicted",
            "later_score",
        )
    )


def _fit_model_factors(
    screens: Screens, scores: DataFrame, features: Features
) -> tuple[Vectors, DataFrame]:
    """Train the model and return its sample and drug factors as inputs for ``find_lowest_products``."""
    labels = scores.selectExpr(
        "0 AS model",
        "id AS sample_id",
        "item AS drug_id",
        "xxhash64(id, item) AS row_index",
        "auc",
    ).withColumn("parts", F.array(F.lit(TRAIN)))
    layers = [DRUG_FEATURES, SAMPLE_FEATURES, DRUG_SLOPES, SAMPLE_LEVELS]
    model = LayeredModel.fit(labels, 1, 1, features, layers)
    n_axes = features.profiles.n_axes

    def with_effects(
        entities: DataFrame, layer: FeatureLayer, effect_layer: str
    ) -> DataFrame:
        entities = entities.select(
            F.lit(0).alias("model"), F.col(layer.key).alias("id")
        )
        scored = weigh_features(
            with_design(entities, features.design(layer.key)),
            model.fits[layer.name].coefficients,
        )
        return scored.join(
            model.fits[effect_layer].effects.selectExpr(
                f"{layer.key} AS id", "weights"
            ),
            "id",
            "left",
        )

    samples = (
        with_effects(
            measured_samples(screens, "transcriptomics"),
            SAMPLE_FEATURES,
            SAMPLE_LEVELS.name,
        )
        .join(
            features.profiles.by_sample.entries.withColumnRenamed("sample_id", "id"),
            "id",
            "left",
        )
        .selectExpr(
            "id",
            f"nvl(profile, array_repeat(0D, {n_axes})) AS vector",
            f"{model.means.item()!r}D + corrections[0] + nvl(weights[0], 0D) AS offset",
        )
    )
    known_drugs = drug_structures(screens).select("drug_id").distinct()
    drugs = with_effects(known_drugs, DRUG_FEATURES, DRUG_SLOPES.name).selectExpr(
        "id AS item",
        "corrections[0] + nvl(weights[0], 0D) AS level",
        f"nvl(slice(weights, 2, {n_axes}), array_repeat(0D, {n_axes})) AS slopes",
    )
    jobs = [
        lambda: materialize(samples, "sample-factors"),
        lambda: materialize(drugs, "drug-factors"),
    ]
    sample_factors, drug_factors = run_concurrently(screens.spark, jobs)
    return Vectors(sample_factors, sample_factors.count(), n_axes), drug_factors
