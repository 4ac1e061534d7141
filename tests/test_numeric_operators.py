"""Check numeric operators against NumPy, with thresholds lowered to exercise the large-data code paths."""

import tracemalloc
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from screenforge.functions.arrays import to_lists
from screenforge.operators import pair_moments, tiles
from screenforge.operators.bounded import create_small_df
from screenforge.operators.item_matrix import ItemMatrix, TilingSettings
from screenforge.operators.pair_moments import (
    cross_moments,
    pairwise_moments,
    top_pairwise_correlations,
)
from screenforge.operators.sparse_solver import _with_matvec_product, solve_sparse
from screenforge.operators.tiles import TopKSpec
from tests.support import to_pandas_df, collect_sorted

SMALL_TILING = TilingSettings(max_block_width=7, samples_per_task=40, rare_share=0.3)


def build_item_matrix(
    spark, values: np.ndarray, min_samples: int, tiling: TilingSettings
) -> ItemMatrix:
    cells = [(*index, values[index]) for index in zip(*np.nonzero(~np.isnan(values)))]
    df = create_small_df(spark, cells, "sample_id bigint, gene bigint, reading double")
    return ItemMatrix.of(df, "gene", "reading", min_samples, tiling)


def generate_values_with_nans(seed: int, n_items: int) -> np.ndarray:
    """Generate sparse and dense item columns: one is constant, one has a large offset and one has an outlier."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(150, n_items))
    values[:, -1], values[:, -2], values[5, -3] = 0.1, values[:, -2] + 1e6, 1e12
    present = rng.random(values.shape) < np.linspace(0.3, 0.95, n_items) ** 3
    present[:2] = present[5, -3] = True
    return np.where(present, values, np.nan)


def expected_correlation(x: np.ndarray, y: np.ndarray) -> tuple:
    both_present = ~np.isnan(x + y)
    x, y = x[both_present], y[both_present]
    return len(x), (
        pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8)
        if np.ptp(x) and np.ptp(y)
        else None
    )


@pytest.mark.parametrize(
    "tiling",
    [TilingSettings(), SMALL_TILING, replace(SMALL_TILING, max_prefix_items=2)],
)
def test_correlations_within_a_matrix(spark, tiling):
    values = generate_values_with_nans(0, 40)
    pairs = pairwise_moments(build_item_matrix(spark, values, 5, tiling), 5).collect()
    expected = {
        (a, b): expected_correlation(values[:, a], values[:, b])
        for a, b in combinations(range(40), 2)
    }
    actual = {
        tuple(sorted((row.left, row.right))): (row.n_samples, row.pearson)
        for row in pairs
    }
    assert len(actual) == len(pairs)
    assert actual == {pair: stats for pair, stats in expected.items() if stats[0] >= 5}


def test_top_k_correlations_break_ties_by_lowest_item_id(spark):
    values = np.repeat(
        np.random.default_rng(0).normal(size=(100, 3)), 12, axis=1
    ) * np.arange(1, 37)
    matrix = build_item_matrix(
        spark, values, 5, TilingSettings(min_blocks=2, samples_per_task=40)
    )
    top_k_df = top_pairwise_correlations(matrix, 5, TopKSpec(2, either_sign=False))
    tied_items = {
        a: [b for b in range(36) if b // 12 == a // 12 and b != a] for a in range(36)
    }
    expected = [
        (a, rank, tied_items[a][rank - 1]) for a in tied_items for rank in (1, 2)
    ]
    assert collect_sorted(top_k_df, "left", "rank", "right") == expected


def test_correlations_between_two_matrices(spark):
    left = generate_values_with_nans(1, 150)
    right = generate_values_with_nans(2, 9)
    wide_tiling = TilingSettings(min_blocks=1, samples_per_task=60)
    pairs_df = cross_moments(
        build_item_matrix(spark, left, 4, wide_tiling),
        build_item_matrix(spark, right, 4, SMALL_TILING),
        4,
    )
    expected = {
        (a, b): expected_correlation(left[:, a], right[:, b])
        for a in range(150)
        for b in range(9)
    }
    actual = {
        (row.left, row.right): (row.n_samples, row.pearson)
        for row in pairs_df.collect()
    }
    assert actual == {pair: stats for pair, stats in expected.items() if stats[0] >= 4}


def test_low_variance_pair_is_not_treated_as_constant(spark):
    steps = np.arange(12.0)
    values = np.column_stack([0.99 + steps * 1e-7, steps**2, np.full(12, 0.7)])
    values = np.vstack([values, [0.01, np.nan, np.nan], [np.nan, np.nan, 0.01]])
    top_k_df = top_pairwise_correlations(
        build_item_matrix(spark, values, 10, TilingSettings()),
        10,
        TopKSpec(1, either_sign=False),
    )
    expected_stats = expected_correlation(steps, steps**2)
    assert collect_sorted(top_k_df) == [
        (0, 1, 1, *expected_stats),
        (1, 1, 0, *expected_stats),
    ]


def test_only_dense_samples_are_tiled(spark, monkeypatch):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 48))
    values[20:][rng.random((380, 48)) > 0.04] = np.nan
    tiled_sample_ids = set()
    original_tile_sums = pair_moments.tile_sums

    def spy_tile_sums(tiles_df, *args):
        tiled_sample_ids.update(
            row.sample_id for row in tiles_df.select("sample_id").collect()
        )
        return original_tile_sums(tiles_df, *args)

    monkeypatch.setattr(pair_moments, "tile_sums", spy_tile_sums)
    tiling = TilingSettings(
        max_block_width=8, rare_share=0.2, max_prefix_items=16, blocks_per_salt=2
    )
    top_k_df = top_pairwise_correlations(
        build_item_matrix(spark, values, 10, tiling), 10, TopKSpec(2, either_sign=False)
    )
    correlations = pd.DataFrame(values).corr().to_numpy() - 9 * np.eye(48)
    expected = [
        (a, rank, b)
        for a in range(48)
        for rank, b in enumerate(np.argsort(-correlations[a])[:2], 1)
    ]
    assert collect_sorted(top_k_df, "left", "rank", "right") == expected
    assert tiled_sample_ids - {None} == set(range(20))


def solve_weighted_ridge(
    x: np.ndarray, y: np.ndarray, penalties: list[float], weights=1.0
) -> np.ndarray:
    return np.linalg.solve(x.T * weights @ x + np.diag(penalties), x.T * weights @ y)


def test_tile_sums_peak_memory_is_bounded():
    slots = to_lists(np.zeros((10_000, 1), np.int32))
    values = to_lists(np.full((10_000, 1), 2.0))
    columns = {
        "left_slots": slots,
        "left_values": values,
        "right_slots": slots,
        "right_values": values,
    }
    tracemalloc.start()
    try:
        totals = tiles._compute_tile_sums(
            [pa.record_batch(columns | {"weight": np.ones(10_000)})], (6, 8, 1024)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(totals[:, 0, 0]) == [10_000, 20_000, 20_000, 40_000, 40_000, 40_000]
    assert peak_bytes < 50 * 2**20


def test_matvec_product_aggregates_only_edge_products(spark, capsys):
    nodes = [(0, 1, 2.0, 1.0), (1, 1, 3.0, 10.0), (2, 1, 4.0, 100.0)]
    state_df = create_small_df(
        spark, nodes, "node int, salts int, diagonal double, p double"
    )
    edges_df = create_small_df(
        spark,
        [(0, 1, 0, 0.5), (1, 0, 0, 0.5)],
        "node int, other int, salt int, weight double",
    )
    product_df = _with_matvec_product(state_df, edges_df)
    product_df.explain()
    assert capsys.readouterr().out.count("partial_") == 1
    assert collect_sorted(product_df, "node", "q") == [(0, 7.0), (1, 30.5), (2, 400.0)]


def test_solve_sparse_handles_high_degree_node(spark):
    matrix = np.diag([60.0, *[2.0, 3.0] * 20])
    matrix[0, 1:-1] = matrix[1:-1, 0] = 1.0
    target = np.random.default_rng(0).normal(size=len(matrix))
    nodes = [
        (node, min(node, 1), matrix[node, node], value)
        for node, value in enumerate(target)
    ]
    edges = [(i, j, matrix[i, j]) for i, j in zip(*np.nonzero(matrix)) if i != j]
    nodes_df = create_small_df(
        spark, nodes, "node bigint, group int, diagonal double, target double"
    )
    edges_df = create_small_df(spark, edges, "node bigint, other bigint, weight double")
    solution = to_pandas_df(
        solve_sparse(nodes_df, edges_df, 3, 1e-7, rows_per_salt=5)
    ).sort_values("node")
    assert solution.x.to_numpy() == pytest.approx(
        np.linalg.solve(matrix, target), abs=1e-7
    )
