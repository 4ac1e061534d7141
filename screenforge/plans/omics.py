"""Merging the expression and copy number measurements of all datasets.

Precedence applies per sample, not per cell. The first dataset with any row for a sample is its *owner*.
Later datasets never fill in its missing values, because their platforms measure on different scales.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenforge.functions.values import is_finite, nan_to_null
from screenforge.operators.grouping import aggregate_skew_aware
from screenforge.schemas import OMICS_KINDS, UNMAPPED_GENE
from screenforge.sources.screens import Screens


def omics_readings(screens: Screens, kind: str) -> DataFrame:
    """Return the rows of an omics table that are included in the benchmark."""
    if kind not in OMICS_KINDS:
        raise ValueError(f"kind must be one of {OMICS_KINDS}, not {kind!r}")
    return screens.contributed(kind).filter("entrez_id IS NOT NULL")


def dataset_cells(
    readings: DataFrame, source: Sequence[str] = ("dataset_rank",)
) -> DataFrame:
    """Compute the mean ``reading`` and ``n_readings`` per source, sample and gene, ignoring nulls and NaN."""
    valid_reading = nan_to_null("reading")
    return readings.groupBy(*source, "sample_id", "entrez_id").agg(
        F.avg(valid_reading).alias("reading"),
        F.count(valid_reading).alias("n_readings"),
    )


def with_owner_rank(cells: DataFrame) -> DataFrame:
    """Add each sample's ``owner_rank`` to cells that are unique per dataset, sample and gene.

    The window holds at most one row per dataset and gene, however often a sample was measured.
    """
    return cells.withColumn(
        "owner_rank", F.min("dataset_rank").over(Window.partitionBy("sample_id"))
    )


def filter_owner_cells(cells: DataFrame) -> DataFrame:
    """Keep only the ``dataset_cells`` that come from their sample's owner."""
    return with_owner_rank(cells).filter("dataset_rank = owner_rank").drop("owner_rank")


def owner_cells(readings: DataFrame, size_factor: int = 1) -> DataFrame:
    """Return the ``dataset_cells`` of each sample's owner, including those without a valid reading.

    ``size_factor`` controls partition sizing, as in ``repartition_by_keys``.
    """
    return filter_owner_cells(
        aggregate_skew_aware(
            readings, ["sample_id"], ["entrez_id"], dataset_cells, size_factor
        )
    )


def merged_cells(screens: Screens, kind: str) -> DataFrame:
    """Return the measured cells of the merged table, without filling missing values."""
    return owner_cells(omics_readings(screens, kind)).filter("n_readings > 0")


def mapped_gene_cells(screens: Screens, kind: str) -> DataFrame:
    """Return the merged cells, excluding unmapped probes."""
    return merged_cells(screens, kind).filter(f"entrez_id != {UNMAPPED_GENE}")


def finite_cells(screens: Screens, kind: str) -> DataFrame:
    """Return the merged cells with a mapped gene and a finite reading, for use in statistics."""
    return (
        mapped_gene_cells(screens, kind).filter(is_finite("reading")).drop("n_readings")
    )


def measured_samples(screens: Screens, kind: str) -> DataFrame:
    """Return the samples with at least one merged cell, without computing the cells."""
    first_measured_rank = F.min(
        F.when(nan_to_null("reading").isNotNull(), F.col("dataset_rank"))
    )
    is_measured = (first_measured_rank == F.min("dataset_rank")).alias("measured")
    return (
        omics_readings(screens, kind)
        .groupBy("sample_id")
        .agg(is_measured)
        .filter("measured")
        .drop("measured")
    )


def sample_owners(readings: DataFrame) -> DataFrame:
    """Return one row per sample, with its owner's ``dataset_rank``."""
    return readings.groupBy("sample_id").agg(
        F.min("dataset_rank").alias("dataset_rank")
    )
