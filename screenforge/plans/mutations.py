"""Merging mutation records. Unlike omics, all datasets are combined and none takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.schemas import UNMAPPED_GENE
from screenforge.sources.screens import Screens

VARIANT_KEY = ("sample_id", "entrez_id", "mutation")


def variant_records(screens: Screens) -> DataFrame:
    """Return the mutation records of contributing datasets with a non-null gene and mutation."""
    return screens.contributed("mutations").filter(
        "entrez_id IS NOT NULL AND mutation IS NOT NULL"
    )


def gene_variant_records(screens: Screens) -> DataFrame:
    """Return the variant records of mapped genes."""
    return variant_records(screens).filter(f"entrez_id != {UNMAPPED_GENE}")


def mutated_genes(screens: Screens) -> DataFrame:
    """Return one row per sample and mapped gene with at least one mutation."""
    return gene_variant_records(screens).select("sample_id", "entrez_id").distinct()


def count_mutations(mutations: DataFrame) -> DataFrame:
    """Count distinct non-null mutations per sample and gene, across all datasets, as ``n_mutations``."""
    return mutations.groupBy("sample_id", "entrez_id").agg(
        F.count_distinct("mutation").alias("n_mutations")
    )
