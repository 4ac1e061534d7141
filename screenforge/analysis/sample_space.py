"""PCA, subtype clustering and nearest neighbor search on sample expression profiles."""

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.operators.bounded import create_small_df
from screenforge.operators.clustering import k_means
from screenforge.operators.neighbors import nearest_neighbors
from screenforge.operators.principal_axes import PrincipalAxes
from screenforge.plans.expression_vectors import ExpressionVectors
from screenforge.sources.screens import Screens, TableSource


def expression_principal_components(
    spark: SparkSession, tables: TableSource, *, n_components: int = 3
) -> DataFrame:
    """Project each sample onto the top principal components of gene expression."""
    vectors = ExpressionVectors.of(Screens.open(spark, tables)).vectors
    pca = PrincipalAxes.fit(vectors, n_components)
    variances = create_small_df(
        spark,
        [
            (axis, variance, variance / pca.total_variance)
            for axis, variance in enumerate(pca.variances)
        ],
        "axis int, variance double, variance_share double",
    )
    return (
        pca.project(vectors)
        .selectExpr("id AS sample_id", "posexplode(scores) AS (axis, score)")
        .join(F.broadcast(variances), "axis")
        .selectExpr(
            "sample_id", "axis + 1 AS component", "score", "variance", "variance_share"
        )
    )


def expression_subtypes(
    spark: SparkSession, tables: TableSource, *, n_subtypes: int = 8
) -> DataFrame:
    """Cluster the samples into expression subtypes with k-means."""
    expression = ExpressionVectors.of(Screens.open(spark, tables))
    typical_norm = sqrt(sum(expression.genes.values("variance")))
    clusters = k_means(expression.vectors, n_subtypes, typical_norm)
    return clusters.toDF("sample_id", "subtype", "squared_distance")


def approx_similar_samples(
    spark: SparkSession, tables: TableSource, *, k: int = 5
) -> DataFrame:
    """Find each sample's approximate nearest neighbors by expression, e.g. proxy cell lines for an organoid."""
    vectors = ExpressionVectors.of(Screens.open(spark, tables)).vectors
    return nearest_neighbors(vectors, k).selectExpr(
        "id AS sample_id",
        "rank AS neighbor_rank",
        "other AS other_sample_id",
        "distance",
    )
