"""Audits of cross-dataset overlap, agreement and each dataset's unique contribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenforge.functions.statistics import pearson
from screenforge.functions.values import is_finite
from screenforge.operators.grouping import repartition_by_keys
from screenforge.operators.joins import lookup_join, union_all
from screenforge.operators.ranking import tie_ranges
from screenforge.plans.drugs import drug_structure_records
from screenforge.plans.mutations import VARIANT_KEY, variant_records
from screenforge.plans.omics import dataset_cells, omics_readings, with_owner_rank
from screenforge.plans.response import pivot_metrics
from screenforge.plans.scores import auc_readings
from screenforge.schemas import EXPERIMENT_KEY, OMICS_KINDS, UNMAPPED_GENE
from screenforge.sources.catalog import Catalog
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize

_PAIR_COLUMNS = ["rank_a", "rank_b"]


def cross_study_overlap(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Count the samples, drugs, sample-drug pairs and experiments shared by each pair of datasets.

    Shared entities are already seen by a model trained on one dataset and tested on the other.
    """
    screens = Screens.open(spark, tables)
    keys = materialize(
        screens.listed("experiments")
        .select("dataset_rank", *EXPERIMENT_KEY)
        .distinct(),
        "keys",
    )
    keys_with_drug = keys.filter("drug_id IS NOT NULL")
    pair_key = ["sample_id", "drug_id"]
    levels = {
        "n_samples": keys.groupBy("sample_id"),
        "n_drugs": keys_with_drug.groupBy("drug_id"),
        "n_pairs": repartition_by_keys(keys_with_drug, pair_key).groupBy(pair_key),
        "n_keys": repartition_by_keys(keys, EXPERIMENT_KEY).groupBy(*EXPERIMENT_KEY),
    }
    membership = screens.catalog.per_dataset("max(true)").alias("held")
    level_dfs = [
        grouped.agg(membership).select("held", F.lit(name).alias("level"))
        for name, grouped in levels.items()
    ]
    # Include a global aggregate (null level) so that dataset pairs with no overlap still get a row.
    patterns = (
        union_all([*level_dfs, keys.agg(membership)]).groupBy("level", "held").count()
    )
    counts = [
        F.expr(f"sum(IF(level = '{name}', count, 0)) AS {name}") for name in levels
    ]
    return _with_dataset_names(
        _explode_dataset_pairs(patterns, "held").groupBy(_PAIR_COLUMNS).agg(*counts),
        screens.catalog,
    )


def cross_study_response_agreement(
    spark: SparkSession, tables: TableSource, *, min_pairs: int = 3
) -> DataFrame:
    """Compare scores between each pair of datasets on the sample-drug pairs that both tested."""
    screens = Screens.open(spark, tables)
    scores = (
        auc_readings(screens.listed("experiments"))
        .groupBy("sample_id", "drug_id")
        .agg(screens.catalog.per_dataset("avg(reading)").alias("scores"))
    )
    paired_scores = _explode_dataset_pairs(scores, "scores").selectExpr(
        "*", "round(a, 9) AS tie_a", "round(b, 9) AS tie_b"
    )
    paired_scores = materialize(paired_scores, "shared-scores")

    # Ranks are global across dataset pairs and sides; the constant offset does not affect correlation.
    long_scores = paired_scores.unpivot(
        [*_PAIR_COLUMNS, "sample_id", "drug_id"], ["tie_a", "tie_b"], "side", "value"
    )
    ties = tie_ranges(
        long_scores, [*_PAIR_COLUMNS, "side", "value"], ["sample_id", "drug_id"]
    )
    for side in "ab":
        average_ranks = ties.filter(f"side = 'tie_{side}'").selectExpr(
            *_PAIR_COLUMNS,
            f"value AS tie_{side}",
            f"(first_place + last_place) / 2 AS place_{side}",
        )
        paired_scores = lookup_join(
            paired_scores, average_ranks, [*_PAIR_COLUMNS, f"tie_{side}"]
        )

    agreement = paired_scores.groupBy(_PAIR_COLUMNS).agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("avg(a - b) AS mean_difference"),
        F.expr("sqrt(avg((a - b) * (a - b))) AS rmse"),
        pearson("a", "b").alias("pearson"),
        pearson("place_a", "place_b").alias("spearman"),
    )
    return _with_dataset_names(
        agreement.filter(f"n_pairs >= {min_pairs}"), screens.catalog
    )


def mutation_report_agreement(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Measure variant agreement between each pair of datasets on the samples that both sequenced."""
    screens = Screens.open(spark, tables)
    catalog = screens.catalog
    variants = variant_records(screens).select("dataset_rank", *VARIANT_KEY).distinct()
    per_sample = variants.groupBy("sample_id").agg(
        catalog.per_dataset("sum(1)").alias("sizes")
    )
    per_variant = variants.groupBy(*VARIANT_KEY).agg(
        catalog.per_dataset("max(true)").alias("held")
    )
    count_dfs = [
        _explode_dataset_pairs(per_sample, "sizes").selectExpr(
            *_PAIR_COLUMNS, "a", "b", "0 AS both"
        ),
        _explode_dataset_pairs(per_variant, "held").selectExpr(
            *_PAIR_COLUMNS, "1 AS both"
        ),
    ]
    agreement = (
        union_all(count_dfs)
        .groupBy(_PAIR_COLUMNS)
        .agg(
            F.expr("count(a) AS n_samples"),
            F.expr("sum(both) AS n_both"),
            F.expr("sum(a) - sum(both) AS n_only_a"),
            F.expr("sum(b) - sum(both) AS n_only_b"),
            F.expr("sum(both) / (sum(a) + sum(b) - sum(both)) AS jaccard"),
        )
    )
    return _with_dataset_names(agreement, catalog)


def omics_precedence_conflicts(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compare each omics profile that the merge discards with the one it keeps.

    ``n_lost`` counts the genes measured in the discarded profile but not in the retained one. A low
    correlation suggests that one of the two datasets mislabelled the sample.
    """
    screens = Screens.open(spark, tables)
    valid_reading = F.when(
        is_finite("reading") & (F.col("entrez_id") != UNMAPPED_GENE), F.col("reading")
    )
    owner_reading = F.expr("max(IF(dataset_rank = owner_rank, reading, NULL))")
    cell_window = Window.partitionBy("sample_id", "entrez_id")

    def compute_conflicts(kind: str) -> DataFrame:
        cells = with_owner_rank(
            dataset_cells(
                omics_readings(screens, kind).withColumn("reading", valid_reading)
            )
        )
        return (
            cells.withColumn("owned", owner_reading.over(cell_window))
            .filter("dataset_rank != owner_rank")
            .selectExpr(
                "*",
                "nvl2(owned, reading, NULL) AS x",
                "nvl2(reading, owned, NULL) AS y",
            )
            .groupBy(
                F.lit(kind).alias("kind"),
                "sample_id",
                screens.catalog.name_of("dataset_rank").alias("dataset"),
                screens.catalog.name_of("owner_rank").alias("owner"),
            )
            .agg(
                F.expr("count(x) AS n_shared"),
                F.expr("count(reading) - count(x) AS n_lost"),
                F.expr("avg(abs(x - y)) AS mean_abs_difference"),
                pearson("x", "y", min_rows=3).alias("pearson"),
            )
        )

    return union_all([compute_conflicts(kind) for kind in OMICS_KINDS])


def dataset_withdrawal_impact(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Count, per dataset, the benchmark records that would be lost or reassigned if it were removed."""
    screens = Screens.open(spark, tables)

    def get_primary_source(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.expr("min(dataset_rank) AS supplier"),
            F.expr("min(dataset_rank) = max(dataset_rank) AS alone"),
        )

    responses = pivot_metrics(screens.listed("experiments"), ())
    samples = get_primary_source(
        omics_readings(screens, "transcriptomics"), "sample_id"
    )
    variants = get_primary_source(variant_records(screens), *VARIANT_KEY)
    structures = get_primary_source(
        drug_structure_records(screens), "drug_id", "smiles"
    )
    impact_flags = union_all(
        [
            screens.contributed("datasets").selectExpr("dataset_rank AS supplier"),
            responses.selectExpr("dataset_rank AS supplier", "true AS n_response_rows"),
            samples.selectExpr(
                "supplier",
                "alone AS n_expression_lost",
                "NOT alone AS n_expression_reassigned",
            ),
            variants.selectExpr("supplier", "alone AS n_mutations_lost"),
            structures.selectExpr("supplier", "alone AS n_structures_lost"),
        ]
    )
    counts = [F.count_if(column).alias(column) for column in impact_flags.columns[1:]]
    return impact_flags.groupBy(
        screens.catalog.name_of("supplier").alias("dataset")
    ).agg(*counts)


def _explode_dataset_pairs(df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array indexed by dataset rank into one row per pair of non-null entries ``a``, ``b``.

    The fan-out depends only on the number of datasets, not on the number of rows.
    """
    return (
        df.selectExpr("*", f"posexplode({array_column}) AS (rank_a, a)")
        .filter("a IS NOT NULL")
        .selectExpr("*", f"posexplode({array_column}) AS (rank_b, b)")
        .filter("b IS NOT NULL AND rank_a < rank_b")
        .drop(array_column)
    )


def _with_dataset_names(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    name_columns = [
        catalog.name_of(f"rank_{side}").alias(f"dataset_{side}") for side in "ab"
    ]
    return pairs.select(*name_columns, "*").drop(*_PAIR_COLUMNS)
