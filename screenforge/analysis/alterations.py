"""Mutation and copy number alteration statistics by gene, sample and gene pair."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.values import copy_number_call
from screenforge.operators.item_matrix import ItemMatrix
from screenforge.operators.joins import lookup_join, union_all
from screenforge.operators.pair_moments import pairwise_moments
from screenforge.operators.ranking import tie_ranges
from screenforge.plans.mutations import (
    count_mutations,
    gene_variant_records,
    mutated_genes,
)
from screenforge.plans.omics import mapped_gene_cells
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize

SKETCH_BUCKETS = 2**16


def gene_alteration_frequencies(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Count the samples with a mutation, copy number loss or copy number gain in each gene.

    ``n_altered`` counts a sample once if the gene is mutated, deeply deleted or amplified.
    """
    screens = Screens.open(spark, tables)
    mutations = gene_variant_records(screens).selectExpr(
        "sample_id", "entrez_id", "true AS mutated"
    )
    alterations = (
        union_all(
            [
                mutations,
                _get_copy_number_calls(screens).withColumn("measured", F.lit(True)),
            ]
        )
        .groupBy("sample_id", "entrez_id")
        .agg(
            *[F.max(column).alias(column) for column in ("mutated", "measured", "call")]
        )
    )
    return alterations.groupBy("entrez_id").agg(
        F.expr("count(mutated) AS n_mutated"),
        F.expr("count(measured) AS n_measured"),
        F.expr("count_if(call = -2) AS n_deep_loss"),
        F.expr("count_if(call = -1) AS n_loss"),
        F.expr("count_if(call = 1) AS n_gain"),
        F.expr("count_if(call = 2) AS n_amplified"),
        F.expr("count(measured) - count(call) AS n_out_of_range"),
        F.expr("count_if(mutated OR abs(call) = 2) AS n_altered"),
    )


def sample_alteration_burden(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Measure genomic instability per sample: mutation burden and fraction of genes with altered copy number."""
    screens = Screens.open(spark, tables)
    burdens = materialize(
        count_mutations(gene_variant_records(screens))
        .groupBy("sample_id")
        .agg(
            F.expr("sum(n_mutations) AS n_mutations"),
            F.expr("count(*) AS n_mutated_genes"),
        ),
        "burdens",
    )
    percentiles = tie_ranges(burdens, ["n_mutations"], ["sample_id"]).selectExpr(
        "n_mutations",
        f"try_divide(last_place + 1, {burdens.count()}) AS burden_percentile",
    )
    instability = (
        _get_copy_number_calls(screens)
        .groupBy("sample_id")
        .agg(
            F.expr("count(*) AS n_measured"),
            F.expr("count_if(call IS DISTINCT FROM 0) / count(*) AS altered_share"),
        )
    )
    return lookup_join(burdens, percentiles, ["n_mutations"]).join(
        instability, "sample_id", "full"
    )


def mutation_cooccurrence(
    spark: SparkSession,
    tables: TableSource,
    *,
    min_samples: int = 5,
    min_share: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find frequently co-mutated gene pairs. A ``lift`` of 1 is expected under independence.

    A pair's support cannot exceed that of either gene, so infrequent genes are pruned before pairing.
    """
    mutations = mutated_genes(Screens.open(spark, tables))
    n_sequenced = mutations.select("sample_id").distinct().count()
    min_support = max(min_samples, ceil(min_share * n_sequenced))
    pairs = pairwise_moments(
        ItemMatrix.of(mutations, "entrez_id", "1", min_support), min_support
    )
    return pairs.selectExpr(
        "least(left, right) AS gene_a",
        "greatest(left, right) AS gene_b",
        "IF(left < right, left_size, right_size) AS n_a",
        "IF(left < right, right_size, left_size) AS n_b",
        "n_samples AS n_both",
        f"n_samples / left_size * {n_sequenced} / right_size AS lift",
    )


def approx_mutation_hotspots(
    spark: SparkSession, tables: TableSource, *, min_share: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Find variants that occur in at least ``min_share`` of the samples, with a minimum of two samples.

    Most variants occur once, so they are filtered out before the shuffle. The first pass counts records
    per hash bucket (a single-row count-min sketch). The sketch never underestimates, so the second pass
    only needs to count samples for variants in buckets that meet the minimum support.
    """
    bucket = F.expr(f"pmod(xxhash64(entrez_id, mutation), {SKETCH_BUCKETS})")
    variants = gene_variant_records(Screens.open(spark, tables)).withColumn(
        "bucket", bucket
    )
    min_support = max(
        2, ceil(min_share * variants.select("sample_id").distinct().count())
    )
    frequent_buckets = (
        variants.groupBy("bucket").count().filter(f"count >= {min_support}")
    )
    return (
        variants.join(F.broadcast(frequent_buckets), "bucket", "left_semi")
        .groupBy("entrez_id", "mutation")
        .agg(F.count_distinct("sample_id").alias("approx_samples"))
        .filter(f"approx_samples >= {min_support}")
    )


def _get_copy_number_calls(screens: Screens) -> DataFrame:
    call = copy_number_call(F.col("reading")).alias("call")
    return mapped_gene_cells(screens, "copy_number").select(
        "sample_id", "entrez_id", call
    )
