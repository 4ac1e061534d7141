"""Gene annotation."""

from pyspark.sql import DataFrame

from screenforge.operators.ranking import keep_first
from screenforge.sources.screens import Screens

ENSEMBL_SOURCE = "ensembl_gene"

ANNOTATION_COLUMNS = ("entrez_id", "gene_symbol", "ensembl_gene_id")


def ensembl_entries(screens: Screens) -> DataFrame:
    """Return the Ensembl gene id entries from all gene dictionaries."""
    return screens.table("genes").filter(f"other_id_source = '{ENSEMBL_SOURCE}'")


def gene_annotations(screens: Screens) -> DataFrame:
    """Return one row per gene and symbol in the first dataset's dictionary, with its first Ensembl id."""
    first_dataset = screens.catalog.only(screens.catalog.names[:1])
    entries = first_dataset.keep(ensembl_entries(screens)).selectExpr(
        "entrez_id", "gene_symbol", "other_id AS ensembl_gene_id", "src_pos"
    )
    return keep_first(entries, ["entrez_id", "gene_symbol"], ["src_pos"]).select(
        *ANNOTATION_COLUMNS
    )


def gene_symbols(screens: Screens) -> DataFrame:
    """Return the lexicographically smallest ``gene_symbol`` for each annotated gene."""
    symbols = gene_annotations(screens).groupBy("entrez_id").agg({"gene_symbol": "min"})
    return symbols.toDF("entrez_id", "gene_symbol")
