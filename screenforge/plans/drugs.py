"""Drug structures. A SMILES string is opaque text: never parsed, trimmed or case-folded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.sources.screens import Screens


def drug_structure_records(screens: Screens) -> DataFrame:
    """Return the drug records of contributing datasets that have both an id and a structure."""
    return screens.contributed("drugs").dropna(subset=["drug_id", "smiles"])


def drug_structures(screens: Screens) -> DataFrame:
    """Return the distinct pairs of ``drug_id`` and ``smiles``. A drug may have several structures."""
    return drug_structure_records(screens).select("drug_id", "smiles").distinct()


def primary_structures(screens: Screens) -> DataFrame:
    """Return the lexicographically smallest ``smiles`` for each drug."""
    return (
        drug_structures(screens).groupBy("drug_id").agg(F.min("smiles").alias("smiles"))
    )
