"""Graph operators that avoid enumerating all pairs within a large group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.operators.joins import LookupTable, lookup_join, union_all
from screenforge.storage.scratch import IterationScope, materialize

# Groups up to this size are expanded into pairs with a self-join.
MAX_PAIRWISE_GROUP_SIZE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` of a two-column edge list with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", SoCC 2014. They never increase the edge count, and they shorten a path
    by a constant factor per iteration. Edges always point from the ``high`` node to the ``low`` one.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    iteration = IterationScope(edges.sparkSession)
    with iteration.step():
        edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        with iteration.step():
            edges = materialize(
                _small_star(materialize(_large_star(edges), "edges")), "edges"
            )
    roots = edges.select("low").distinct().selectExpr("low AS high", "low")
    return edges.union(roots).toDF("node", "component")


def count_neighbors(
    memberships: DataFrame,
    node_col: str,
    group_col: str,
    max_pairwise_size: int = MAX_PAIRWISE_GROUP_SIZE,
) -> DataFrame:
    """Count the other nodes that share a group with each node. ``memberships`` must be deduplicated.

    Nodes without neighbors are omitted. Nodes with the same set of large groups form a *cohort*, whose
    neighbors are counted once. Only small groups are expanded into pairs, to add the remaining neighbors.
    """
    memberships = memberships.selectExpr(f"{node_col} AS node", f"{group_col} AS group")
    group_sizes = (
        memberships.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared = materialize(
        lookup_join(memberships, group_sizes, ["group"]), "shared-groups"
    )
    small_groups = shared.filter(f"size <= {max_pairwise_size}")
    large_groups = shared.filter(f"size > {max_pairwise_size}")
    pairs = small_groups.join(
        small_groups.selectExpr("group", "node AS other"), "group"
    ).filter("node != other")
    pairs = pairs.select("node", "other").distinct()
    counts = (
        pairs.selectExpr("node", "1 AS n")
        if large_groups.isEmpty()
        else _count_neighbors_by_cohort(large_groups, pairs)
    )
    return counts.groupBy(F.col("node").alias(node_col)).agg(
        F.sum("n").alias("n_neighbors")
    )


def _count_neighbors_by_cohort(large_groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return partial counts ``n`` per ``node``: its large-group neighbors, plus 1 per extra neighbor in ``pairs``."""
    # A 128-bit XOR of the group hashes fingerprints the set without collecting it into one row.
    cohort_sql = "hex(bit_xor(xxhash64(1, group))) || '-' || hex(bit_xor(xxhash64(2, group))) AS cohort"
    nodes = large_groups.groupBy("node").agg(
        F.expr(cohort_sql), F.expr("max(struct(size, group)) AS largest")
    )
    nodes = LookupTable.of(nodes, ["node"])
    cohort_groups = nodes.join_to(large_groups).groupBy(
        "cohort", "group", F.col("largest.group").alias("largest")
    )
    cohort_groups = materialize(
        cohort_groups.agg(F.count("*").alias("weight")), "cohort-groups"
    )
    other_cohorts = cohort_groups.selectExpr(
        "group", "cohort AS other_cohort", "weight"
    )

    # Use the size of a cohort's largest group directly, and search its other groups for cohorts outside that one.
    outside_largest = (
        lookup_join(
            cohort_groups.filter("group != largest").drop("weight"),
            other_cohorts,
            ["group"],
        )
        .selectExpr("cohort", "largest AS group", "other_cohort", "weight")
        .distinct()
        .join(other_cohorts, ["group", "other_cohort"], "left_anti")
        .groupBy("cohort")
        .agg(F.sum("weight").alias("beyond"))
    )
    large_counts = lookup_join(nodes.entries, outside_largest, ["cohort"], "left")

    pair_keys = ["cohort", "other_cohort"]
    swapped_pairs = nodes.join_to(pairs, "left").selectExpr(
        "other AS node", "node AS other", "cohort AS other_cohort"
    )
    pairs = materialize(
        nodes.join_to(swapped_pairs, "left").drop("largest"), "small-pairs"
    )
    overlapping = lookup_join(
        pairs.select(pair_keys).distinct(), cohort_groups, ["cohort"]
    ).join(other_cohorts, ["group", "other_cohort"])
    extra_pairs = lookup_join(
        pairs, overlapping.select(pair_keys).distinct(), pair_keys, "left_anti"
    )
    return large_counts.selectExpr(
        "node", "largest.size - 1 + nvl(beyond, 0) AS n"
    ).union(extra_pairs.selectExpr("node", "1"))


def _min_neighbors(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    joined = lookup_join(edges, _min_neighbors(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = lookup_join(edges, _min_neighbors(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = [
        edges.selectExpr("high AS node", "true AS is_high"),
        edges.selectExpr("low AS node"),
    ]
    degree_checks = (
        union_all(endpoints)
        .groupBy("node")
        .agg(F.expr("max(is_high) AND count(*) > 1 AS loose"))
    )
    return degree_checks.filter("loose").isEmpty()
