"""Gene expression and mutation biomarkers of drug response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.statistics import zero_if_negligible, squared_deviations
from screenforge.operators.item_matrix import ItemMatrix
from screenforge.operators.joins import lookup_join
from screenforge.operators.pair_moments import cross_moments, top_cross_correlations
from screenforge.operators.tiles import TopKSpec
from screenforge.plans.mutations import mutated_genes, variant_records
from screenforge.plans.omics import finite_cells
from screenforge.plans.scores import pooled_scores
from screenforge.session import run_concurrently
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize

# A difference below this fraction of the original value has lost too much precision to cancellation.
_MIN_REMAINDER_RATIO = 1e-5


def expression_response_biomarkers(
    spark: SparkSession, tables: TableSource, *, k: int = 10, min_samples: int = 10
) -> DataFrame:
    """Return the top ``k`` genes per drug by absolute correlation between expression and drug score."""
    screens = Screens.open(spark, tables)
    expression = finite_cells(screens, "transcriptomics")
    drugs, genes = _build_drug_and_gene_matrices(
        pooled_scores(screens), expression, "reading", min_samples
    )
    return top_cross_correlations(
        drugs, genes, min_samples, TopKSpec(k, either_sign=True)
    ).selectExpr(
        "left AS drug_id",
        "rank AS gene_rank",
        "right AS entrez_id",
        "n_samples",
        "pearson",
        "co_deviations / right_deviations AS slope",
    )


def mutation_response_association(
    spark: SparkSession, tables: TableSource, *, min_group: int = 5
) -> DataFrame:
    """Compute Welch's t-statistic for the scores of mutated vs. wild-type samples, per drug and gene.

    Samples with no reported mutations are treated as unsequenced and excluded from both groups.
    """
    if min_group < 2:
        raise ValueError("a group needs at least two samples to have a variance")
    screens = Screens.open(spark, tables)
    sequenced = variant_records(screens).select("sample_id").distinct()
    scores = materialize(
        lookup_join(pooled_scores(screens), sequenced, ["sample_id"], "left_semi"),
        "scores",
    )
    mutations = mutated_genes(screens)
    mutated = cross_moments(
        *_build_drug_and_gene_matrices(scores, mutations, "1", min_group), min_group
    ).selectExpr(
        "left AS drug_id",
        "right AS entrez_id",
        "n_samples AS n_mutated",
        "left_size - n_samples AS n_wild",
        "left_mean AS mean_mutated",
        "left_deviations AS within_mutated",
    )
    moments = _with_wild_type_moments(
        mutated.filter(f"n_wild >= {min_group}"), scores, mutations
    )
    variance = "within_mutated / n_mutated / (n_mutated - 1) + within_wild / n_wild / (n_wild - 1)"
    t_stats = moments.withColumn(
        "welch_t", F.expr(f"try_divide(mean_mutated - mean_wild, sqrt({variance}))")
    )
    stat_cols = [
        zero_if_negligible(name, 1e-9).alias(name)
        for name in ("mean_mutated", "mean_wild", "welch_t")
    ]
    return t_stats.select("drug_id", "entrez_id", "n_mutated", "n_wild", *stat_cols)


def _with_wild_type_moments(
    mutated: DataFrame, scores: DataFrame, mutations: DataFrame
) -> DataFrame:
    """Add the wild-type mean and sum of squared deviations for each drug-gene pair.

    Most samples are wild-type for most genes, so the moments are derived by subtracting the mutated group
    from the drug's totals. Only pairs affected by catastrophic cancellation are recomputed from their scores.
    """
    pair_keys = ["drug_id", "entrez_id"]
    mean = F.avg("score")
    deviations = squared_deviations("score")
    totals = scores.groupBy("drug_id").agg(
        mean.alias("mean"), deviations.alias("deviations")
    )
    ss_between = (
        "pow(mean_mutated - mean, 2) * n_mutated * (n_mutated + n_wild) / n_wild"
    )
    moments = materialize(
        mutated.join(totals, "drug_id").selectExpr(
            *mutated.columns,
            "mean - (mean_mutated - mean) * n_mutated / n_wild AS mean_wild",
            f"greatest(deviations - within_mutated - {ss_between}, 0D) AS within_wild",
            "deviations",
        ),
        "mutation-groups",
    )
    is_imprecise = F.col("within_wild") < _MIN_REMAINDER_RATIO * F.col("deviations")
    if moments.filter(is_imprecise).isEmpty():
        return moments
    gene_counts = mutations.groupBy("entrez_id").agg(F.count("*").alias("gene_size"))
    pairs = materialize(
        lookup_join(moments.filter(is_imprecise), gene_counts, ["entrez_id"]),
        "imprecise-groups",
    )
    # Use the cheaper join for each pair: the drug's samples or the gene's mutated samples.
    is_rare = F.expr("2 * gene_size < n_wild")
    wild_type = lookup_join(
        scores, pairs.filter(~is_rare).select(pair_keys), ["drug_id"]
    )
    wild_type = wild_type.join(mutations, ["sample_id", "entrez_id"], "left_anti")
    exact = wild_type.groupBy(pair_keys).agg(
        mean.alias("mean_wild"), deviations.alias("within_wild")
    )
    exact = exact.unionByName(
        _wild_type_moments_by_magnitude(
            pairs.filter(is_rare).select(pair_keys), scores, mutations
        )
    )
    return moments.filter(~is_imprecise).unionByName(
        moments.drop("mean_wild", "within_wild").join(exact, pair_keys)
    )


def _wild_type_moments_by_magnitude(
    pairs: DataFrame, scores: DataFrame, mutations: DataFrame
) -> DataFrame:
    """Compute wild-type moments for majority wild-type pairs without enumerating their wild-type samples.

    Scores are centered on the drug's median, which lies within the wild-type range, and bucketed by order
    of magnitude. Mutated samples are subtracted within each bucket to avoid loss of precision.
    """
    pair_keys = ["drug_id", "entrez_id"]
    offset = "(score - median)"
    scores = lookup_join(
        scores, pairs.select("drug_id").distinct(), ["drug_id"], "left_semi"
    )
    medians = scores.groupBy("drug_id").agg(
        F.percentile_approx("score", 0.5).alias("median")
    )
    magnitude = F.expr(f"nvl(floor(log10(abs({offset}))), -999)")
    scores = materialize(
        lookup_join(scores, medians, ["drug_id"]).withColumn("magnitude", magnitude),
        "magnitudes",
    )

    group_keys = [*pair_keys, "median", "magnitude"]
    terms = {"n": "1D", "total": offset, "squares": f"{offset} * {offset}"}
    totals = scores.groupBy("drug_id", *group_keys[2:]).agg(
        *(F.expr(f"sum({t}) AS {n}") for n, t in terms.items())
    )
    mutated = lookup_join(pairs, mutations, ["entrez_id"]).join(
        scores, ["drug_id", "sample_id"]
    )
    return (
        lookup_join(pairs, totals, ["drug_id"])
        .unionByName(
            mutated.selectExpr(
                *group_keys, *(f"-{term} AS {name}" for name, term in terms.items())
            )
        )
        .groupBy(group_keys)
        .agg(*(F.sum(name).alias(name) for name in terms))
        .filter("n > 0")
        .groupBy(pair_keys)
        .agg(
            F.expr("max(median) + sum(total) / sum(n) AS mean_wild"),
            F.expr("sum(squares) - pow(sum(total), 2) / sum(n) AS within_wild"),
        )
    )


def _build_drug_and_gene_matrices(
    scores: DataFrame, cells: DataFrame, value: str, min_samples: int
) -> list[ItemMatrix]:
    return run_concurrently(
        scores.sparkSession,
        [
            lambda: ItemMatrix.of(scores, "drug_id", "score", min_samples),
            lambda: ItemMatrix.of(cells, "entrez_id", value, min_samples),
        ],
    )
