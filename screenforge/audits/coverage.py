"""Audits of feature coverage, imputation rates, gene annotations and batch effects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenforge.functions.statistics import squared_deviations
from screenforge.functions.values import sample_label
from screenforge.operators.joins import lookup_join, union_all
from screenforge.plans.drugs import drug_structure_records
from screenforge.plans.genes import ensembl_entries, gene_annotations
from screenforge.plans.matrices import (
    COPY_NUMBER,
    EXPRESSION,
    MATRICES,
    GeneAxis,
    MatrixLayout,
    matrix_cells,
    matrix_genes,
    matrix_input_rows,
)
from screenforge.plans.omics import finite_cells
from screenforge.plans.response import pivot_metrics
from screenforge.schemas import UNMAPPED_GENE
from screenforge.sources.screens import Screens, TableSource


def feature_coverage(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Count the response rows covered by each feature type, per dataset and study."""
    screens = Screens.open(spark, tables)
    matrix_samples = [
        matrix_input_rows(screens, layout).selectExpr(
            "sample_id", f"true AS {layout.name}"
        )
        for layout in MATRICES
    ]
    flags = [F.max(layout.name).alias(layout.name) for layout in MATRICES]
    samples = union_all(matrix_samples).groupBy("sample_id").agg(*flags)
    drugs = (
        drug_structure_records(screens)
        .selectExpr("drug_id", "true AS structure")
        .distinct()
    )

    response = pivot_metrics(screens.listed("experiments"), ())
    response = lookup_join(
        lookup_join(response, samples, ["sample_id"], "left"),
        drugs,
        ["drug_id"],
        "left",
    )
    return response.groupBy("dataset", "study").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(expression) AS n_expression"),
        F.expr("count(copy_number) AS n_copy_number"),
        F.expr("count(mutation_count) AS n_mutations"),
        F.expr("count(structure) AS n_structure"),
        F.expr(
            "count_if(expression AND copy_number AND mutation_count AND structure) AS n_complete"
        ),
    )


def matrix_fill_rates(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute the fraction of imputed values per sample in the expression and copy number matrices."""
    screens = Screens.open(spark, tables)

    def compute_fill_rates(layout: MatrixLayout) -> DataFrame:
        genes = GeneAxis.of(matrix_genes(screens, layout))
        return (
            matrix_cells(screens, layout)
            .join(genes.columns, "entrez_id", "left")
            .groupBy("sample_id", "dataset_rank")
            .agg(F.expr("count(gene_pos, value) AS n_measured"))
            .select(
                F.lit(layout.name).alias("matrix"),
                sample_label(),
                screens.catalog.name_of("dataset_rank").alias("owner"),
                "n_measured",
                F.expr(f"{genes.width} - n_measured AS n_filled"),
                F.expr(
                    f"try_divide({genes.width} - n_measured, {genes.width}) AS fill_rate"
                ),
            )
        )

    return union_all([compute_fill_rates(EXPRESSION), compute_fill_rates(COPY_NUMBER)])


def gene_annotation_audit(spark: SparkSession, tables: TableSource) -> DataFrame:
    """List measured genes with missing or duplicate annotations.

    ``named_elsewhere`` indicates whether another dataset's gene table has a symbol for the gene.
    """
    screens = Screens.open(spark, tables)
    measured_genes = union_all(
        [
            screens.contributed(layout.table)
            .groupBy(F.lit(layout.table).alias("kind"), "entrez_id")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count(DISTINCT sample_id) AS n_samples"),
            )
            for layout in MATRICES
        ]
    )
    annotation_counts = (
        gene_annotations(screens)
        .groupBy("entrez_id")
        .agg(F.expr("count(*) AS n_entries"), F.expr("count(gene_symbol) AS n_symbols"))
    )
    other_datasets = screens.catalog.without(screens.catalog.names[:1])
    named_elsewhere = (
        other_datasets.keep(ensembl_entries(screens))
        .filter("gene_symbol IS NOT NULL")
        .selectExpr("entrez_id", "true AS named_elsewhere")
        .distinct()
    )
    problem_expr = f"""CASE WHEN entrez_id IS NULL THEN 'no_id'
                       WHEN entrez_id = {UNMAPPED_GENE} THEN 'sentinel'
                       WHEN n_entries IS NULL THEN 'unannotated'
                       WHEN n_entries > 1 THEN 'duplicated'
                       WHEN n_symbols = 0 THEN 'no_symbol' END AS problem"""
    return (
        measured_genes.join(annotation_counts, "entrez_id", "left")
        .join(named_elsewhere, "entrez_id", "left")
        .selectExpr(
            "kind", "entrez_id", problem_expr, "n_rows", "n_samples", "named_elsewhere"
        )
        .filter("problem IS NOT NULL")
        .fillna(False, ["named_elsewhere"])
    )


def expression_batch_effects(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Measure per-gene batch effects in the merged expression data, treating each dataset as a batch.

    ``dataset_share`` is the fraction of a gene's variance explained by differences between dataset means.
    """
    batch_stats = (
        finite_cells(Screens.open(spark, tables), "transcriptomics")
        .groupBy("entrez_id", "dataset_rank")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(reading) AS mean"),
            F.expr("min(reading) AS lowest"),
            F.expr("max(reading) AS highest"),
            squared_deviations("reading").alias("within"),
        )
    )
    gene_window = Window.partitionBy("entrez_id")
    gene_mean = F.expr("sum(n * mean)").over(gene_window) / F.sum("n").over(gene_window)
    return (
        batch_stats.withColumn("between", F.col("n") * (F.col("mean") - gene_mean) ** 2)
        .groupBy("entrez_id")
        .agg(
            F.expr("sum(n) AS n_samples"),
            F.expr("count(*) AS n_datasets"),
            F.expr("max(mean) - min(mean) AS mean_spread"),
            F.when(
                F.expr("min(lowest) < max(highest)"),
                F.try_divide(F.sum("between"), F.sum("between") + F.sum("within")),
            ).alias("dataset_share"),
        )
        .filter("n_datasets >= 2")
    )
