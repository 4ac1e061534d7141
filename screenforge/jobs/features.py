"""Jobs for the benchmark's features: four sample-by-gene matrices and the drug structures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenforge.functions.sparse import dense_array, gather_cells
from screenforge.functions.values import copy_number_call, is_finite, sample_label
from screenforge.operators.joins import lookup_join, union_all
from screenforge.plans.drugs import drug_structures, primary_structures
from screenforge.plans.genes import ANNOTATION_COLUMNS, gene_annotations
from screenforge.plans.matrices import (
    COPY_NUMBER_CALLS_FILE,
    COPY_NUMBER,
    EXPRESSION,
    MATRICES,
    MUTATION_COUNT,
    FeatureMatrix,
    GeneAxis,
    MatrixLayout,
    build_feature_matrix,
    gene_order,
    matrix_cells,
    matrix_genes,
    matrix_input_rows,
    sample_axis,
)
from screenforge.plans.mutations import VARIANT_KEY, count_mutations, variant_records
from screenforge.plans.omics import dataset_cells, merged_cells, omics_readings
from screenforge.plans.response import number_response, with_labels
from screenforge.plans.settings import (
    DEFAULT_SETTINGS,
    STRUCTURE_COLUMNS,
    BenchmarkSettings,
)
from screenforge.schemas import OMICS_KINDS
from screenforge.session import run_concurrently
from screenforge.sinks.tsv import write_matrix, write_table
from screenforge.sources.benchmark_files import read_matrix
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize
from screenforge.storage.work_folder import (
    BENCHMARK_FOLDER,
    STRUCTURES_FILE,
    WorkFolder,
)


def gene_reference(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the gene symbols and Ensembl ids for all matrix headers, from the first dataset's gene table."""
    return gene_annotations(Screens.open(spark, tables))


def matrix_gene_axes(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the annotated gene columns of each matrix, indexed in file order."""
    screens = Screens.open(spark, tables)
    genes = union_all(
        [
            matrix_genes(screens, layout).withColumn("matrix", F.lit(layout.name))
            for layout in MATRICES
        ]
    )
    gene_pos = (
        F.row_number().over(Window.partitionBy("matrix").orderBy(gene_order())) - 1
    )
    return genes.select("matrix", gene_pos.alias("gene_pos"), *ANNOTATION_COLUMNS)


def matrix_sample_axes(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return each matrix's samples, indexed in file order, with the first dataset containing each.

    For expression and copy number, that dataset takes precedence and provides the sample's entire row.
    """
    screens = Screens.open(spark, tables)
    axes = run_concurrently(
        spark, [partial(sample_axis, screens, layout) for layout in MATRICES]
    )
    named_axes = [
        axis.withColumn("matrix", F.lit(layout.name))
        for axis, layout in zip(axes, MATRICES)
    ]
    first_dataset = screens.catalog.name_of("dataset_rank").alias("first_dataset")
    return union_all(named_axes).select(
        "matrix", "sample_pos", "sample_label", first_dataset
    )


def expression_matrix(
    spark: SparkSession,
    tables: TableSource,
    *,
    settings: BenchmarkSettings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the merged expression matrix and return it in long format; unmeasured genes are 0."""
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    return _export_matrix(tables, settings.layout(EXPRESSION), work_folder).long_form(
        "expression"
    )


def expression_sample_vectors(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the expression matrix as one ``values`` array per sample, so it loads without parsing."""
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    work_folder.claim("expression_vectors")
    matrix = build_feature_matrix(Screens.open(spark, tables), EXPRESSION)
    return work_folder.save(matrix.vectors(), "expression_vectors")


def copy_number_matrix(
    spark: SparkSession,
    tables: TableSource,
    *,
    settings: BenchmarkSettings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the merged copy ratio matrix and return it in long format; unmeasured genes are 1 (normal)."""
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    return _export_matrix(tables, settings.layout(COPY_NUMBER), work_folder).long_form(
        "copy_ratio"
    )


def copy_number_call_matrix(
    spark: SparkSession,
    tables: TableSource,
    *,
    settings: BenchmarkSettings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the copy ratios as calls from -2 to 2 and return each sample's comma-separated calls."""
    return _export_calls(
        tables, WorkFolder.at(spark, work_dir, overwrite), settings
    ).comma_separated()


def mutation_count_matrix(
    spark: SparkSession,
    tables: TableSource,
    *,
    settings: BenchmarkSettings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write distinct mutation counts per sample and named gene, and return one row per sample."""
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    return _export_matrix(
        tables, settings.layout(MUTATION_COUNT), work_folder
    ).comma_separated()


def read_matrix_file(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the copy number call matrix, then read the file back in long format."""
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    calls = _export_calls(tables, work_folder, DEFAULT_SETTINGS)
    if calls.lines.size == 0:
        return calls.long_form("cn_call").drop("sample_pos")
    cells = read_matrix(
        spark, work_folder.path(BENCHMARK_FOLDER, COPY_NUMBER_CALLS_FILE), "int"
    )
    return cells.withColumnRenamed("value", "cn_call")


def write_structures(
    screens: Screens, path: str, settings: BenchmarkSettings, overwrite: bool = False
) -> DataFrame:
    """Write and return the distinct drug-structure pairs."""
    structures = materialize(
        drug_structures(screens).toDF(*STRUCTURE_COLUMNS), "structures"
    )
    output_df = structures.withColumn("_piece", F.lit(0))
    write_table(
        output_df,
        settings.header(STRUCTURE_COLUMNS),
        structures.count(),
        path,
        overwrite,
    )
    return structures


def drug_smiles_table(
    spark: SparkSession,
    tables: TableSource,
    *,
    settings: BenchmarkSettings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write each drug's distinct structures to ``x_data/drug_SMILES.tsv`` and return them."""
    path = WorkFolder.at(spark, work_dir, overwrite).claim(
        BENCHMARK_FOLDER, STRUCTURES_FILE
    )
    return write_structures(Screens.open(spark, tables), path, settings, overwrite)


def dataset_omics_cells(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the mean reading per dataset, sample and gene, including those that the merge discards."""
    screens = Screens.open(spark, tables)
    readings = [
        omics_readings(screens, kind).withColumn("kind", F.lit(kind))
        for kind in OMICS_KINDS
    ]
    return dataset_cells(union_all(readings), ["kind", "dataset"])


def merged_omics_cells(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the measured cells of the omics matrices with their source dataset, without fill values.

    Use this table for statistics: fill values in the matrices are indistinguishable from measurements.
    """
    screens = Screens.open(spark, tables)
    cells = union_all(
        [
            merged_cells(screens, kind).withColumn("kind", F.lit(kind))
            for kind in OMICS_KINDS
        ]
    )
    dataset = screens.catalog.name_of("dataset_rank").alias("dataset")
    output_df = cells.select(
        "kind", "sample_id", "entrez_id", dataset, "reading", "n_readings"
    )
    return WorkFolder.at(spark, work_dir, overwrite).save(
        output_df, "merged_omics_cells", ("kind",)
    )


def merged_mutations(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the deduplicated mutations used in the count matrix, each with its source datasets."""
    screens = Screens.open(spark, tables)
    report_counts = screens.catalog.per_dataset("count(*)")
    source_datasets = F.transform(
        "reported", lambda n, rank: F.when(n > 0, screens.catalog.name_of(rank))
    )
    return (
        variant_records(screens)
        .groupBy(*VARIANT_KEY)
        .agg(report_counts.alias("reported"), F.count("*").alias("n_reports"))
        .select(
            *VARIANT_KEY,
            F.array_join(source_datasets, ",").alias("origins"),
            "n_reports",
        )
    )


def gene_mutation_counts(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Count distinct mutations per sample and reported gene, without the count matrix's fill values."""
    return count_mutations(
        matrix_input_rows(Screens.open(spark, tables), MUTATION_COUNT)
    )


def multi_omics_table(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Align the four matrices on the samples and gene columns common to all of them."""
    screens = Screens.open(spark, tables)
    common_genes = GeneAxis.of(
        union_all([matrix_genes(screens, layout) for layout in MATRICES])
        .groupBy("entrez_id", "gene_symbol")
        .count()
        .filter(f"count = {len(MATRICES)}")
        .drop("count")
    )
    cells = union_all(
        [
            matrix_cells(screens, layout).selectExpr(
                "sample_id",
                "entrez_id",
                f"value AS {layout.name}",
                f"{1 << bit} AS source",
            )
            for bit, layout in enumerate(MATRICES)
        ]
    )
    sample_rows = (
        cells.join(common_genes.columns, "entrez_id", "left")
        .groupBy("sample_id")
        .agg(
            F.bit_or("source").alias("sources"),
            *[gather_cells(layout.name).alias(layout.name) for layout in MATRICES],
        )
        .filter(f"bit_count(sources) = {len(MATRICES)}")
    )
    dense_arrays = [
        dense_array(F.col(layout.name), common_genes.width, F.lit(layout.fill)).alias(
            layout.name
        )
        for layout in MATRICES
    ]
    return (
        sample_rows.select(
            sample_label(),
            F.posexplode(F.arrays_zip(*dense_arrays)).alias("gene_pos", "cell"),
        )
        .join(common_genes.columns, "gene_pos")
        .select(
            "sample_label",
            "entrez_id",
            "gene_symbol",
            "cell.expression",
            F.col("cell.copy_number").alias("copy_ratio"),
            copy_number_call(F.col("cell.copy_number")).alias("cn_call"),
            F.col("cell.mutation_count").cast("int").alias("mutation_count"),
        )
    )


def model_input_index(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save an index mapping each usable response row to its drug structure and matrix row positions.

    A row is usable if it has a finite AUC, an expression profile and a structure. ``row_index`` is
    preserved, so the split lists still apply.
    """
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    work_folder.claim("model_input_index")
    screens = Screens.open(spark, tables)
    structures = primary_structures(screens)
    response, expression, copy_number, mutations = run_concurrently(
        spark,
        [
            partial(number_response, screens.listed("experiments"), ["auc"]),
            *[partial(sample_axis, screens, layout) for layout in MATRICES],
        ],
    )
    positions = (
        expression.selectExpr("sample_id", "sample_pos AS expression_pos")
        .join(
            copy_number.selectExpr("sample_id", "sample_pos AS copy_number_pos"),
            "sample_id",
            "left",
        )
        .join(
            mutations.selectExpr("sample_id", "sample_pos AS mutation_pos"),
            "sample_id",
            "left",
        )
    )
    response_rows = lookup_join(
        response.rows.filter(is_finite("auc")), positions, ["sample_id"]
    )
    index = with_labels(lookup_join(response_rows, structures, ["drug_id"])).select(
        "row_index",
        "dataset",
        "sample_label",
        "chem_id",
        "auc",
        "smiles",
        *positions.columns[1:],
    )
    return work_folder.save(index, "model_input_index", ("dataset",))


def _export_matrix(
    tables: TableSource, layout: MatrixLayout, work_folder: WorkFolder
) -> FeatureMatrix:
    path = work_folder.claim(BENCHMARK_FOLDER, layout.file)
    matrix = build_feature_matrix(Screens.open(work_folder.spark, tables), layout)
    write_matrix(matrix, path, work_folder.overwrite)
    return matrix


def _export_calls(
    tables: TableSource, work_folder: WorkFolder, settings: BenchmarkSettings
) -> FeatureMatrix:
    path = work_folder.claim(BENCHMARK_FOLDER, COPY_NUMBER_CALLS_FILE)
    ratios = build_feature_matrix(
        Screens.open(work_folder.spark, tables), settings.layout(COPY_NUMBER)
    )
    calls = ratios.discretized(settings.call_edges, settings.calls)
    write_matrix(calls, path, work_folder.overwrite)
    return calls
