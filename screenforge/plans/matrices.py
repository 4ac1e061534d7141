"""The sample-by-gene feature matrices."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.functions.sparse import (
    dense_array,
    dense_text,
    gather_cells,
    map_values,
)
from screenforge.functions.values import (
    COPY_NUMBER_CALLS,
    COPY_RATIO_EDGES,
    discretize,
    sample_label,
)
from screenforge.operators.bounded import collect_bounded
from screenforge.operators.grouping import repartition_by_keys, estimate_num_partitions
from screenforge.operators.numbering import (
    NumberedTable,
    range_partition,
    number_range_partitions,
    number_rows,
)
from screenforge.plans.genes import ANNOTATION_COLUMNS, gene_annotations
from screenforge.plans.mutations import count_mutations
from screenforge.plans.omics import (
    dataset_cells,
    filter_owner_cells,
    owner_cells,
    sample_owners,
)
from screenforge.schemas import OMICS_KINDS, UNMAPPED_GENE
from screenforge.sources.screens import Screens

# Each line of a matrix file has one field per gene column. A human genome needs about 60,000.
MAX_GENE_COLUMNS = 1_000_000

# A task that builds lines holds its rows in the partial and final phases of two aggregations: by cell and by sample.
_LINE_SIZE_FACTOR = 4


@dataclass(frozen=True)
class MatrixLayout:
    """The settings that differ between feature matrices."""

    name: str
    table: str
    file: str
    fill: float
    gene_filter: str = "true"
    sample_order: tuple[str, ...] = ("dataset_rank", "sample_id")
    header_order: tuple[str, ...] = ("entrez_id", "gene_symbol", "ensembl_gene_id")
    header_names: tuple[str, ...] | None = None
    missing_annotation: str = ""


EXPRESSION = MatrixLayout(
    name="expression",
    table="transcriptomics",
    file="x_data/cancer_gene_expression.tsv",
    fill=0.0,
    gene_filter=f"entrez_id != {UNMAPPED_GENE}",
    header_order=("ensembl_gene_id", "entrez_id", "gene_symbol"),
    missing_annotation="0",
)
COPY_NUMBER = MatrixLayout(
    name="copy_number",
    table="copy_number",
    file="x_data/cancer_copy_number.tsv",
    fill=1.0,
)
MUTATION_COUNT = MatrixLayout(
    name="mutation_count",
    table="mutations",
    file="x_data/cancer_mutation_count.tsv",
    fill=0,
    gene_filter="gene_symbol IS NOT NULL",
    sample_order=("sample_label",),
)
MATRICES = (EXPRESSION, COPY_NUMBER, MUTATION_COUNT)

COPY_NUMBER_CALLS_FILE = "x_data/cancer_discretized_copy_number.tsv"


@dataclass(frozen=True)
class GeneAxis:
    """Gene columns with their ``gene_pos``. Their count is bounded, so they are safe to broadcast."""

    columns: DataFrame
    table: pa.Table

    @classmethod
    def of(cls, ordered_genes: DataFrame) -> "GeneAxis":
        genes = collect_bounded(ordered_genes, MAX_GENE_COLUMNS, "gene columns")
        indexed_genes = genes.append_column(
            "gene_pos", pa.array(range(len(genes)), pa.int32())
        )
        return cls(
            F.broadcast(ordered_genes.sparkSession.createDataFrame(indexed_genes)),
            indexed_genes,
        )

    @property
    def width(self) -> int:
        return len(self.table)

    def values(self, column: str) -> list:
        """Return the values of one gene attribute, ordered by ``gene_pos``."""
        return self.table[column].to_pylist()


@dataclass(frozen=True)
class FeatureMatrix:
    """A matrix stored as sparse ``lines`` (``sample_label``, ``sample_pos``, ``cells``) and a fill value."""

    layout: MatrixLayout
    genes: GeneAxis
    lines: NumberedTable
    fill: Column

    def vectors(self) -> DataFrame:
        """Return one row per sample, with a dense ``values`` array in gene order."""
        values = dense_array(F.col("cells"), self.genes.width, self.fill)
        return self.lines.rows.select(
            "sample_label", "sample_pos", values.alias("values")
        )

    def long_form(self, value_name: str) -> DataFrame:
        """Unpivot the matrix to one annotated row per sample and gene column."""
        cells = self.vectors().select(
            "*", F.posexplode_outer("values").alias("gene_pos", value_name)
        )
        return cells.join(self.genes.columns, "gene_pos").select(
            "sample_label", "sample_pos", "gene_pos", *ANNOTATION_COLUMNS, value_name
        )

    def comma_separated(self) -> DataFrame:
        """Return one row per sample, with all its ``cells`` as a comma-separated string."""
        text = dense_text(F.col("cells"), self.genes.width, self.fill, ",")
        return self.lines.rows.select(
            "sample_label", "sample_pos", F.substr(text, F.lit(2)).alias("cells")
        )

    def discretized(
        self,
        edges: Sequence[float] = COPY_RATIO_EDGES,
        labels: Sequence[int] = COPY_NUMBER_CALLS,
    ) -> "FeatureMatrix":
        """Return the matrix with every value, measured or filled, replaced by its bin label."""
        cells = map_values(
            F.col("cells"), lambda value: discretize(value, edges, labels)
        )
        lines = self.lines._replace(rows=self.lines.rows.withColumn("cells", cells))
        return replace(self, lines=lines, fill=discretize(self.fill, edges, labels))


def gene_order() -> list[Column]:
    """Return the sort order of a matrix's gene columns."""
    return [F.asc("entrez_id"), F.asc_nulls_last("gene_symbol")]


def matrix_input_rows(screens: Screens, layout: MatrixLayout) -> DataFrame:
    """Return a matrix's input rows. Each adds its sample and gene to the axes, even if it has no value."""
    return screens.contributed(layout.table).filter("entrez_id IS NOT NULL")


def matrix_genes(screens: Screens, layout: MatrixLayout) -> DataFrame:
    """Return the annotated gene columns of a matrix. A gene with two symbols gets two columns."""
    genes = matrix_input_rows(screens, layout).select("entrez_id").distinct()
    return genes.join(gene_annotations(screens), "entrez_id", "left").filter(
        layout.gene_filter
    )


def matrix_cells(
    screens: Screens, layout: MatrixLayout, size_factor: int = 1
) -> DataFrame:
    """Return a ``value`` for each sample and gene pair in the input; null where the fill value applies.

    ``dataset_rank`` identifies the sample's owner. It is null for mutation counts, which combine all datasets.
    ``size_factor`` controls partition sizing, as in ``repartition_by_keys``.
    """
    df = matrix_input_rows(screens, layout)
    if layout.table == "mutations":
        counts = count_mutations(
            repartition_by_keys(df, ["sample_id"], size_factor)
        ).withColumnRenamed("n_mutations", "value")
        return counts.withColumn("dataset_rank", F.lit(None).cast("int"))
    return owner_cells(df, size_factor).withColumnRenamed("reading", "value")


def sample_axis(screens: Screens, layout: MatrixLayout) -> DataFrame:
    """Return each sample's ``sample_pos`` in a matrix, without computing the cells."""
    return _number_samples(
        sample_owners(matrix_input_rows(screens, layout)), layout
    ).rows


def build_feature_matrix(screens: Screens, layout: MatrixLayout) -> FeatureMatrix:
    """Merge all contributing datasets into one matrix."""
    screens.check("datasets", "experiments", "genes", layout.table)
    genes = GeneAxis.of(matrix_genes(screens, layout).orderBy(gene_order()))
    return FeatureMatrix(
        layout, genes, _build_numbered_lines(screens, layout, genes), F.lit(layout.fill)
    )


def _build_numbered_lines(
    screens: Screens, layout: MatrixLayout, genes: GeneAxis
) -> NumberedTable:
    """Build one numbered line per sample.

    Large omics inputs are range-partitioned by sample, so the lines are ordered without another shuffle.
    """
    readings = matrix_input_rows(screens, layout)
    is_ordered_by_owner = (
        layout.table in OMICS_KINDS and layout.sample_order == MatrixLayout.sample_order
    )
    if is_ordered_by_owner and (
        n_partitions := estimate_num_partitions(
            readings, ["sample_id"], _LINE_SIZE_FACTOR
        )
    ):
        cells = filter_owner_cells(
            dataset_cells(range_partition(readings, ["sample_id"], n_partitions))
        )
        lines = _build_sample_lines(
            cells.withColumnRenamed("reading", "value"), genes
        ).select("*", sample_label())
        return number_range_partitions(
            lines, ["sample_id"], "sample_pos", "dataset_rank"
        )
    return _number_samples(
        _build_sample_lines(matrix_cells(screens, layout, _LINE_SIZE_FACTOR), genes),
        layout,
    )


def _build_sample_lines(cells: DataFrame, genes: GeneAxis) -> DataFrame:
    return (
        cells.join(genes.columns, "entrez_id", "left")
        .groupBy("sample_id")
        .agg(
            F.min("dataset_rank").alias("dataset_rank"),
            gather_cells("value").alias("cells"),
        )
    )


def _number_samples(samples: DataFrame, layout: MatrixLayout) -> NumberedTable:
    return number_rows(
        samples.select("*", sample_label()), layout.sample_order, "sample_pos"
    )
