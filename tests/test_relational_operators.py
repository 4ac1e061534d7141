"""Check relational operators against brute-force implementations on skewed input."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenforge.errors import TooLargeError
from screenforge.operators import joins
from screenforge.operators.bounded import collect_bounded, create_small_df
from screenforge.operators.draws import (
    OrderStatistic,
    random_draw_sql,
    find_order_statistics,
)
from screenforge.operators.graphs import connected_components, count_neighbors
from screenforge.operators.numbering import number_rows
from screenforge.operators.ranking import exact_quantiles, keep_first, tie_ranges
from tests.support import collect_sorted


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_fraction(df) -> float:
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_number_rows_follows_sort_order_with_skewed_key(spark, no_broadcasts):
    df = spark.range(3000).selectExpr(
        "IF(id % 10 < 8, 5, nullif(id % 7, 0)) AS key", "-id AS tie"
    )
    numbered = number_rows(df.repartition(5), ["key", "tie"], "number")
    assert numbered.size == 3000
    assert [row_number for *_, row_number in collect_sorted(numbered.rows)] == list(
        range(3000)
    )
    assert len(numbered.rows.inputFiles()) == 8


def test_number_rows_handles_empty_input(spark):
    numbered = number_rows(spark.range(0), ["id"], "number")
    assert (numbered.size, numbered.rows.collect()) == (0, [])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_lookup_joins_match_plain_join(spark, no_broadcasts, how):
    facts_df = spark.range(2000).selectExpr(
        "IF(id % 3 = 0, NULL, IF(id % 3 = 1, 4, id % 50)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id % 30 AS key", "id AS entry")
    expected = collect_sorted(facts_df.join(lookup_df, "key", how))
    hot_keys = joins.HotKeys(facts_df, rows_per_salt=50)
    assert (
        collect_sorted(
            joins.salted_join(facts_df, lookup_df, ["key"], how, hot_keys=hot_keys)
        )
        == expected
    )
    assert (
        collect_sorted(joins.lookup_join(facts_df, lookup_df, ["key"], how)) == expected
    )


def test_salted_join_reduces_partition_skew(spark, no_broadcasts):
    facts_df = spark.range(4000).selectExpr("IF(id % 10 = 0, id, 0) AS key", "id")
    lookup_df = spark.range(4000).toDF("key")
    assert max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.9
    assert (
        max_partition_fraction(
            joins.salted_join(
                facts_df, lookup_df, ["key"], hot_keys=joins.HotKeys(facts_df, 50)
            )
        )
        < 0.5
    )


def test_lookup_join_requires_salt_columns_when_join_key_is_only_id(
    spark, no_broadcasts
):
    facts_df = spark.range(4000).selectExpr(
        "0 AS model", "array(double(id)) AS values", "id / 7 AS target"
    )
    lookup_df = spark.range(3).toDF("model")
    hot_keys = joins.HotKeys(facts_df, 50)
    for salt_by in (None, ["model"]):
        with pytest.raises(ValueError, match="needs another column"):
            joins.lookup_join(facts_df, lookup_df, ["model"], salt_by=salt_by)
    assert (
        max_partition_fraction(
            joins.lookup_join(
                facts_df, lookup_df, ["model"], salt_by=["values"], hot_keys=hot_keys
            )
        )
        < 0.5
    )
    assert hot_keys.of(["model"]) is hot_keys.of(["model"])


def test_lookup_table_uses_uncompressed_size_for_broadcast_decision(spark):
    lookup_df = spark.range(2000).selectExpr(
        "id AS key", "array_repeat(0D, 1000) AS vector"
    )
    table = joins.LookupTable.of(lookup_df, ["key"])
    joined_df = table.join_to(
        spark.range(10**8).selectExpr("id AS key", "id"),
        hot_keys=joins.HotKeys(lookup_df),
    )
    assert table.n_bytes > 16_000_000
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_null_safe_join_matches_null_keys(spark):
    left_rows = [(None, 1, "l1"), ("a", None, "l2"), ("", 0, "l3")]
    left_df = create_small_df(spark, left_rows, "k string, t int, l string")
    right_df = create_small_df(
        spark, [(None, 1, "r1"), (None, None, "r2")], "k string, t int, r string"
    )
    joined_df = joins.join_null_safe(left_df, right_df, ["k", "t"], "left")
    assert collect_sorted(joined_df) == [
        ("", 0, "l3", None),
        ("a", None, "l2", None),
        (None, 1, "l1", "r1"),
    ]


def test_keep_first_does_not_skip_nulls(spark):
    df = create_small_df(
        spark,
        [(1, 2, "b"), (1, 1, None), (None, 3, "c")],
        "key int, place int, v string",
    )
    assert collect_sorted(keep_first(df, ["key"], ["place"]), "key", "v") == [
        (1, None),
        (None, "c"),
    ]


def test_tied_values_share_rank_range(spark):
    df = create_small_df(spark, enumerate([3, 1, 3, 3, 9]), "id int, v int")
    assert collect_sorted(tie_ranges(df, ["v"], ["id"])) == [
        (1, 0, 0),
        (3, 1, 3),
        (9, 4, 4),
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        size: [round(rng.random(), 2) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 902)
    }
    records = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    probabilities = {"low": 0.0, "quarter": 0.25, "half": 0.5, "high": 1.0}
    df = create_small_df(spark, records, "key int, id int, v double")
    actual = {
        key: quantiles
        for key, *quantiles in exact_quantiles(
            df, ["key"], "v", probabilities, ["id"]
        ).collect()
    }
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


@pytest.mark.parametrize("radius", [4.0, 0.02])
def test_order_statistics_are_exact_even_outside_initial_search_interval(spark, radius):
    units_df = spark.range(5000).selectExpr(
        "IF(id < 3, 'small', 'large') AS group", "id AS unit"
    )
    order_stats = [OrderStatistic("large", -7, k, 4997) for k in (1, 3998, 4997)] + [
        OrderStatistic("small", -7, 2, 3)
    ]
    draws = collect_sorted(units_df.selectExpr("group", random_draw_sql(-7, "unit")))
    expected = {
        stat: [draw for group, draw in draws if group == stat.group][stat.k - 1]
        for stat in order_stats
    }
    assert find_order_statistics(units_df, order_stats, radius) == expected


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, spoke) for spoke in range(1000, 2000)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    actual = dict(
        connected_components(create_small_df(spark, edges, "a int, b int")).collect()
    )
    assert actual == {1: 1, 2: 1} | dict.fromkeys(chain, 100) | dict.fromkeys(
        range(1000, 2000), 1000
    )


@pytest.mark.parametrize("max_paired", [3, 32, 1000])
def test_neighbor_counts_match_brute_force(spark, max_paired):
    rng = random.Random(0)
    memberships = {
        (rng.randrange(200), rng.choice([0, 0, 1, rng.randrange(90)]))
        for _ in range(500)
    }
    pairs = {
        (a, b) for a, g in memberships for b, h in memberships if g == h and a != b
    }
    counts_df = count_neighbors(
        create_small_df(spark, memberships, "n int, g int"), "n", "g", max_paired
    )
    assert dict(counts_df.collect()) == Counter(a for a, _ in pairs)


def test_count_neighbors_avoids_pair_explosion_in_large_groups(spark):
    groups_sql = "IF(id < 100000, array(-1L, -2L, id DIV 2), array(id - 100000))"
    memberships_df = spark.range(100_010).selectExpr(
        "id AS n", f"explode({groups_sql}) AS g"
    )
    counts_df = count_neighbors(memberships_df, "n", "g").groupBy("n_neighbors").count()
    assert collect_sorted(counts_df) == [(2, 10), (99_999, 99_980), (100_000, 20)]


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(TooLargeError, match="more than 4 numbers"):
        collect_bounded(spark.range(5), 4, "numbers")
