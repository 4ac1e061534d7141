"""Additive model that separates drug potency, sample sensitivity and dataset bias."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.operators.sparse_solver import solve_sparse
from screenforge.plans.scores import dataset_scores
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize

FACTORS = {"dataset": "dataset", "sample": "sample_id", "drug": "drug_id"}


def fit_additive_effects(
    spark: SparkSession,
    tables: TableSource,
    *,
    penalty: float = 5.0,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Fit each score as the overall mean plus a dataset, a sample and a drug effect.

    Raw means are confounded because datasets test different samples and drugs; ``adjusted_auc`` is a
    factor level's mean adjusted for the other two factors. The effects are fitted by ridge regression with
    L2 coefficient ``penalty``, and each is within ``tolerance`` of the exact solution.
    """
    screens = Screens.open(spark, tables)
    scores_df = materialize(dataset_scores(screens), "scores")
    mean = scores_df.agg(F.avg("score")).first()[0] or 0.0
    node_exprs = [f"'{factor}:' || {column}" for factor, column in FACTORS.items()]

    levels_df = materialize(
        scores_df.selectExpr(
            f"explode(array({', '.join(node_exprs)})) AS node", "score"
        )
        .groupBy("node")
        .agg(
            F.count("*").alias("n_scores"), F.sum(F.col("score") - mean).alias("target")
        )
        .withColumn("factor", F.substring_index("node", ":", 1))
        .withColumn("member", F.expr("substring(node, length(factor) + 2)")),
        "members",
    )
    edge_structs = ", ".join(
        f"struct({a} AS node, {b} AS other)" for a, b in permutations(node_exprs, 2)
    )
    edges = scores_df.selectExpr(f"inline(array({edge_structs}))").groupBy(
        "node", "other"
    )
    edges = materialize(
        edges.agg(F.expr("double(count(*)) AS weight")), "co-occurrences"
    )

    # Solver groups of effects that shift together: one for all samples, one for all drugs, one per dataset.
    group = F.when(F.col("factor") == "sample", 0).when(F.col("factor") == "drug", 1)
    group = group.otherwise(2 + screens.catalog.rank_of("member"))
    unknowns_df = levels_df.withColumns(
        {"group": group, "diagonal": F.col("n_scores") + float(penalty)}
    )

    # No eigenvalue of the normal equations is below the penalty, so the residual bounds the error.
    effects_df = solve_sparse(
        unknowns_df, edges, 2 + len(screens.catalog.names), tolerance * penalty
    )
    return levels_df.join(effects_df, "node").select(
        "factor", "member", "n_scores", (F.col("x") + mean).alias("adjusted_auc")
    )
