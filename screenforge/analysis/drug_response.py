"""Drug response analyses: sensitivity, selectivity, exposure time effects and profile similarity."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenforge.functions.statistics import (
    zero_if_negligible,
    pearson,
    round_for_ranking,
    sample_variance,
)
from screenforge.functions.values import is_finite
from screenforge.operators.item_matrix import ItemMatrix
from screenforge.operators.joins import lookup_join
from screenforge.operators.pair_moments import top_pairwise_correlations
from screenforge.operators.ranking import exact_quantiles, top_k
from screenforge.operators.tiles import TopKSpec
from screenforge.plans.response import has_auc_label, pivot_metrics
from screenforge.plans.scores import dataset_scores, pooled_scores
from screenforge.schemas import METRICS
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize

QUARTILES = {"q1_score": 0.25, "median_score": 0.5, "q3_score": 0.75}


def drug_sensitivity_summary(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of the scores per dataset and drug."""
    scores = materialize(dataset_scores(Screens.open(spark, tables)), "scores")
    group_keys = ["dataset", "drug_id"]
    moments = scores.groupBy(group_keys).agg(
        F.count("*").alias("n_samples"),
        F.avg("score").alias("mean_score"),
        F.sqrt(sample_variance("score")).alias("sd_score"),
    )
    quartiles = exact_quantiles(scores, group_keys, "score", QUARTILES, ["sample_id"])
    stat_cols = [
        zero_if_negligible(name).alias(name)
        for name in ("mean_score", "sd_score", *QUARTILES)
    ]
    return moments.join(quartiles, group_keys).select(
        *group_keys, "n_samples", *stat_cols
    )


def selective_drugs_per_sample(
    spark: SparkSession, tables: TableSource, *, k: int = 5, min_samples: int = 5
) -> DataFrame:
    """Return the ``k`` most selective drugs for each sample, ranked by ascending per-drug z-score."""
    scores = materialize(pooled_scores(Screens.open(spark, tables)), "scores")
    drug_stats = (
        scores.groupBy("drug_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean"),
            F.sqrt(sample_variance("score")).alias("sd"),
        )
        .filter(f"n >= {min_samples} AND sd > 0")
    )
    z_scores = lookup_join(scores, drug_stats, ["drug_id"]).withColumn(
        "z_score", zero_if_negligible("(score - mean) / sd")
    )
    ranked = top_k(
        z_scores,
        ["sample_id"],
        [round_for_ranking("z_score"), "drug_id"],
        k,
        "drug_rank",
    )
    return ranked.select(
        "sample_id",
        "drug_rank",
        "drug_id",
        zero_if_negligible("score").alias("score"),
        "z_score",
    )


def exposure_time_effect(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compare AUC between consecutive exposure times in otherwise identical experiments."""
    response = pivot_metrics(
        Screens.open(spark, tables).listed("experiments").filter("metric = 'auc'"),
        ["auc"],
    )
    window = Window.partitionBy("dataset", "sample_id", "drug_id", "study").orderBy(
        "time_h"
    )
    intervals = (
        response.filter(has_auc_label() & F.expr("time_h IS NOT NULL"))
        .select(
            "*",
            F.lead("time_h").over(window).alias("to_time_h"),
            F.lead("auc").over(window).alias("next_auc"),
        )
        .filter("to_time_h IS NOT NULL")
    )
    return intervals.groupBy(
        "dataset", "study", F.expr("time_h AS from_time_h"), "to_time_h"
    ).agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("avg(auc) AS mean_auc_before"),
        F.expr("avg(next_auc) AS mean_auc_after"),
        F.expr("count_if(auc - next_auc > 1e-9) AS n_stronger"),
    )


def metric_correlations(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute pairwise Pearson correlations between response metrics per dataset, to guide label selection."""
    screens = Screens.open(spark, tables)
    response = pivot_metrics(screens.listed("experiments"))
    finite_metrics = response.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in METRICS}
    )
    pairs = list(combinations(sorted(METRICS), 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    names_a, names_b = (F.lit(list(names)) for names in zip(*pairs))
    return (
        finite_metrics.selectExpr(
            "dataset_rank", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
        )
        .selectExpr("*", "nvl2(b, a, NULL) AS x", "nvl2(a, b, NULL) AS y")
        .groupBy("dataset_rank", "pair")
        .agg(
            F.count("x").alias("n_rows"), pearson("x", "y", min_rows=3).alias("pearson")
        )
        .select(
            screens.catalog.name_of("dataset_rank").alias("dataset"),
            F.get(names_a, "pair").alias("metric_a"),
            F.get(names_b, "pair").alias("metric_b"),
            "n_rows",
            "pearson",
        )
    )


def drug_profile_similarity(
    spark: SparkSession, tables: TableSource, *, k: int = 5, min_samples: int = 10
) -> DataFrame:
    """Return each drug's ``k`` most correlated drugs across samples, which may share its mechanism of action."""
    scores = pooled_scores(Screens.open(spark, tables))
    drugs = ItemMatrix.of(scores, "drug_id", "score", min_samples)
    neighbors = top_pairwise_correlations(
        drugs, min_samples, TopKSpec(k, either_sign=False)
    )
    return neighbors.toDF(
        "drug_id", "neighbor_rank", "other_drug_id", "n_samples", "pearson"
    )
