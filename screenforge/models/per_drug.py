"""Per-drug ridge regression of response on gene expression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.operators.bounded import array_literal
from screenforge.operators.joins import lookup_join
from screenforge.operators.wide_ridge import fit_wide_ridge
from screenforge.plans.expression_vectors import ExpressionVectors
from screenforge.plans.scores import pooled_scores
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize
from screenforge.storage.work_folder import WorkFolder

MODELS_TABLE = "per_drug_ridge_models"


def fit_per_drug_ridge_models(
    spark: SparkSession,
    tables: TableSource,
    *,
    penalty: float = 100.0,
    min_samples: int = 20,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Fit a ridge regression for each drug with at least ``min_samples`` samples and return the fitted scores.

    Writes one row per drug with its ``intercept`` and its ``gene_weights`` by entrez_id. The weights
    apply to expression values that are mean-centered per gene.
    """
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    work_folder.claim(MODELS_TABLE)
    screens = Screens.open(spark, tables)
    expression = ExpressionVectors.of(screens)
    scores = pooled_scores(screens).selectExpr(
        "drug_id AS key", "sample_id AS id", "score AS target"
    )
    scores = materialize(
        lookup_join(scores, expression.vectors.rows.select("id"), ["id"], "left_semi"),
        "scores",
    )
    fits = materialize(
        fit_wide_ridge(scores, expression.vectors, penalty, min_samples), "drug-fits"
    )

    entrez_ids = array_literal(expression.genes.values("entrez_id"), "array<bigint>")
    gene_weights = F.arrays_zip(
        entrez_ids.alias("entrez_id"), F.col("weights").alias("weight")
    )
    models = fits.filter("weights IS NOT NULL").withColumn("gene_weights", gene_weights)
    work_folder.save(
        models.selectExpr("key AS drug_id", "intercept", "gene_weights"), MODELS_TABLE
    )
    return fits.selectExpr(
        "key AS drug_id", "id AS sample_id", "target AS score", "fitted"
    )
