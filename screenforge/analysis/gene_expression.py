"""Gene expression variability, co-expression and correlation with copy number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.statistics import (
    pearson,
    round_for_ranking,
    sample_variance,
    slope,
)
from screenforge.operators.item_matrix import ItemMatrix
from screenforge.operators.joins import union_all
from screenforge.operators.numbering import number_rows
from screenforge.operators.pair_moments import top_pairwise_correlations
from screenforge.operators.tiles import TopKSpec
from screenforge.plans.genes import gene_symbols
from screenforge.plans.omics import finite_cells
from screenforge.sources.screens import Screens, TableSource


def gene_expression_variability(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Rank genes by descending variance of measured expression, e.g. for feature selection."""
    screens = Screens.open(spark, tables)
    gene_stats = (
        finite_cells(screens, "transcriptomics")
        .groupBy("entrez_id")
        .agg(
            F.count("*").alias("n_samples"),
            F.avg("reading").alias("mean_reading"),
            sample_variance("reading").alias("variance"),
        )
        .filter("n_samples >= 2")
        .withColumn("steadiness", -round_for_ranking("variance"))
    )
    ranked = number_rows(gene_stats, ["steadiness", "entrez_id"], "place").rows
    return ranked.join(gene_symbols(screens), "entrez_id", "left").selectExpr(
        "entrez_id",
        "gene_symbol",
        "n_samples",
        "mean_reading",
        "variance",
        "int(place + 1) AS variance_rank",
    )


def copy_number_expression_correlation(
    spark: SparkSession, tables: TableSource, *, min_samples: int = 10
) -> DataFrame:
    """Compute the Pearson correlation and regression slope of expression on copy number for each gene."""
    screens = Screens.open(spark, tables)
    key_cols = ["sample_id", "entrez_id"]
    expression = finite_cells(screens, "transcriptomics").selectExpr(
        *key_cols, "reading AS expression"
    )
    copy_ratio = finite_cells(screens, "copy_number").selectExpr(
        *key_cols, "reading AS copy_ratio"
    )
    # Both inputs are already partitioned by sample. groupBy reuses that partitioning; a join would reshuffle.
    return (
        union_all([expression, copy_ratio])
        .groupBy(key_cols)
        .agg(
            F.max("expression").alias("expression"),
            F.max("copy_ratio").alias("copy_ratio"),
        )
        .dropna()
        .groupBy("entrez_id")
        .agg(
            F.count("*").alias("n_samples"),
            pearson("copy_ratio", "expression").alias("pearson"),
            slope("expression", on="copy_ratio").alias("slope"),
        )
        .filter(f"n_samples >= {min_samples}")
    )


def gene_coexpression(
    spark: SparkSession, tables: TableSource, *, k: int = 10, min_samples: int = 10
) -> DataFrame:
    """Build a co-expression network from each gene's top ``k`` neighbors by absolute correlation."""
    expression = finite_cells(Screens.open(spark, tables), "transcriptomics")
    genes = ItemMatrix.of(expression, "entrez_id", "reading", min_samples)
    neighbors = top_pairwise_correlations(
        genes, min_samples, TopKSpec(k, either_sign=True)
    )
    return neighbors.toDF(
        "entrez_id", "neighbor_rank", "other_entrez_id", "n_samples", "pearson"
    )
