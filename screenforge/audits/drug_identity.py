"""Audits of whether drug IDs map one-to-one to compounds."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.operators.graphs import connected_components, count_neighbors
from screenforge.operators.joins import lookup_join, union_all
from screenforge.plans.drugs import drug_structures
from screenforge.plans.response import pivot_metrics
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize


def drug_structure_audit(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Count each drug's response rows, datasets, structures and other IDs sharing a structure (``n_twins``)."""
    screens = Screens.open(spark, tables)
    structures = materialize(drug_structures(screens), "structures")
    response_counts = (
        pivot_metrics(screens.listed("experiments"), ())
        .filter("drug_id IS NOT NULL")
        .groupBy("drug_id", "dataset")
        .agg(F.expr("count(*) AS n_response_rows"), F.expr("1 AS n_datasets"))
    )
    duplicate_counts = count_neighbors(structures, "drug_id", "smiles").toDF(
        "drug_id", "n_twins"
    )
    count_cols = ["n_response_rows", "n_datasets", "n_structures", "n_twins"]
    return (
        union_all(
            [
                response_counts,
                structures.selectExpr("drug_id", "1 AS n_structures"),
                duplicate_counts,
            ]
        )
        .groupBy(F.col("drug_id").alias("chem_id"))
        .agg(
            *[
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in count_cols
            ]
        )
    )


def drug_identity_groups(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Group drug IDs into connected components linked by a shared structure or name.

    A drug-blind split that separates two IDs from the same group leaks that compound.
    """
    drugs = (
        Screens.open(spark, tables)
        .listed("drugs", "chem_name")
        .filter("drug_id IS NOT NULL")
    )
    normalized_name = F.translate(F.trim("chem_name"), ascii_uppercase, ascii_lowercase)
    aliases = materialize(
        drugs.select(
            "drug_id",
            F.posexplode(F.array("smiles", normalized_name)).alias("kind", "alias"),
        )
        .filter("alias != ''")
        .distinct(),
        "aliases",
    )
    # Link each ID to the smallest ID with the same alias, creating one edge per ID instead of one per pair.
    shared_aliases = (
        aliases.groupBy("kind", "alias")
        .agg(F.min("drug_id").alias("first_id"), F.count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    edges = lookup_join(aliases, shared_aliases, ["kind", "alias"]).select(
        "drug_id", "first_id"
    )
    components = connected_components(edges).toDF("drug_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        drugs.select("drug_id")
        .distinct()
        .join(lookup_join(components, group_sizes, ["group_id"]), "drug_id", "left")
        .selectExpr(
            "drug_id",
            "coalesce(group_id, drug_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
