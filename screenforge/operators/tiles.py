"""Block multiplication of two item matrices, one *tile* (pair of blocks) at a time.

Each task accumulates a tile's product while streaming its samples, so memory use depends only on the
block width. A tile with many samples is sharded across tasks, and their partial sums are then merged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from screenforge.functions.arrays import (
    slice_batches,
    flatten_lists,
    to_lists,
    to_matrix,
)
from screenforge.operators.item_matrix import ItemMatrix
from screenforge.session import get_shuffle_partitions

# Terms summed over the samples that have both a left value x and a right value y.
SUM_EXPRESSIONS = {
    "n": "1",
    "sum_x": "x",
    "sum_y": "y",
    "sum_xx": "x * x",
    "sum_yy": "y * y",
    "sum_xy": "x * y",
}

# Squared deviations below this fraction of the sum of squares indicate catastrophic cancellation or
# rounding noise around a constant. Such a pair is numerically unstable, and its sums must not be relied on.
CANCELLATION_THRESHOLD = 1e-5

# Sentinel ``weight`` for a row that excludes the item pairs in its slots instead of representing a sample.
EXCLUSION_WEIGHT = -1e15

# Number of left items multiplied at a time, using only the samples that contain at least one of them.
_STRIP_WIDTH = 64

# Correlations within this tolerance of the top-k cutoff are kept, since they may tie after rounding.
_TIE_TOLERANCE = 1e-8

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TopKSpec:
    """Limits results to each item's ``k`` strongest correlations, so most pairs are pruned within their tile."""

    k: int
    either_sign: bool


def tile_sums(
    tiles: DataFrame,
    left: ItemMatrix,
    right: ItemMatrix,
    min_shared: int,
    top_k_spec: TopKSpec | None,
) -> DataFrame:
    """Aggregate ``SUM_EXPRESSIONS`` per ``left_no`` and ``right_no`` from joined segments with a ``weight``."""
    shape = (len(SUM_EXPRESSIONS), left.block_width, right.block_width)
    symmetric = left is right

    def aggregate_tiles(
        grouped: GroupedData, sum_fn: Callable[[Batches, tuple], np.ndarray]
    ) -> DataFrame:
        def emit_pair_sums(key: tuple, batches: Batches) -> Batches:
            totals = sum_fn(batches, shape)
            mask = totals[0] >= min_shared
            if top_k_spec:
                mask = _top_k_candidates(totals, mask, top_k_spec, symmetric)
            rows, columns = np.nonzero(mask)
            item_nos = [
                rows + key[0].as_py() * shape[1],
                columns + key[1].as_py() * shape[2],
            ]
            yield pa.record_batch(
                [*item_nos, *totals[:, rows, columns]],
                ["left_no", "right_no", *SUM_EXPRESSIONS],
            )

        sums_schema = ", ".join(f"{name} double" for name in SUM_EXPRESSIONS)
        return grouped.applyInArrow(
            emit_pair_sums, f"left_no bigint, right_no bigint, {sums_schema}"
        )

    def compute_partial_sums(key: tuple, batches: Batches) -> Batches:
        by_slot = (
            _compute_tile_sums(batches, shape).swapaxes(0, 1).reshape(shape[1], -1)
        )
        blocks = {
            "left_block": pa.repeat(key[0], shape[1]),
            "right_block": pa.repeat(key[1], shape[1]),
        }
        yield pa.record_batch(
            blocks | {"slot": np.arange(shape[1]), "sums": to_lists(by_slot)}
        )

    tile_no = f"(left_block * {right.n_blocks} + right_block)"
    unsharded_sums = aggregate_tiles(
        _group_round_robin(tiles.filter("left_shards = 1"), tile_no), _compute_tile_sums
    )
    if left.n_samples <= left.tiling.samples_per_task:
        return unsharded_sums
    shard_no = f"{tile_no} * left_shards + pmod(xxhash64(sample_id), left_shards)"
    partial_sums = _group_round_robin(
        tiles.filter("left_shards > 1"), shard_no
    ).applyInArrow(
        compute_partial_sums,
        "left_block bigint, right_block bigint, slot bigint, sums array<double>",
    )
    return unsharded_sums.union(
        aggregate_tiles(_group_round_robin(partial_sums, tile_no), _sum_shards)
    )


def _group_round_robin(df: DataFrame, index_sql: str) -> GroupedData:
    """Assign tiles to partitions round-robin, then group by tile and task.

    Tiles are few and expensive, so hash partitioning would cause skew by placing several in one task.
    """
    n_tasks = get_shuffle_partitions(df.sparkSession)
    partitioned = df.withColumn(
        "task", F.expr(f"int(({index_sql}) % {n_tasks})")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("left_block", "right_block", "task")


def _compute_tile_sums(batches: Batches, shape: tuple) -> np.ndarray:
    """Compute the sums for every pair of left and right slots in a tile."""

    def to_dense(
        rows: np.ndarray, slots: np.ndarray, values: np.ndarray, dense_shape: tuple
    ) -> tuple:
        present = np.zeros(dense_shape)
        dense = np.zeros(dense_shape)
        present[rows, slots], dense[rows, slots] = 1.0, values
        return present, dense

    totals = np.zeros(shape)
    for batch in slice_batches(batches, max(shape)):
        right_coo = (
            *flatten_lists(batch["right_slots"]),
            flatten_lists(batch["right_values"])[1],
        )
        all_has_y, all_y = to_dense(*right_coo, (len(batch), shape[2]))
        all_has_y *= batch["weight"].to_numpy()[:, None]
        rows, slots = flatten_lists(batch["left_slots"])
        _, values = flatten_lists(batch["left_values"])
        for start in np.unique(slots // _STRIP_WIDTH) * _STRIP_WIDTH:
            strip = totals[:, start : start + _STRIP_WIDTH]
            in_strip = (slots >= start) & (slots < start + _STRIP_WIDTH)
            samples, strip_rows = np.unique(rows[in_strip], return_inverse=True)
            has_x, x = to_dense(
                strip_rows,
                slots[in_strip] - start,
                values[in_strip],
                (len(samples), strip.shape[1]),
            )
            has_y, y = all_has_y[samples], all_y[samples]
            factors = [
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x * x, has_y),
                (has_x, y * y),
                (x, y),
            ]
            for total, (a, b) in zip(strip, factors):
                total += a.T @ b
    return totals


def _sum_shards(batches: Batches, shape: tuple) -> np.ndarray:
    by_slot = np.zeros((shape[1], shape[0] * shape[2]))
    for batch in batches:
        np.add.at(
            by_slot,
            batch["slot"].to_numpy(),
            to_matrix(batch["sums"], by_slot.shape[1]),
        )
    return by_slot.reshape(shape[1], shape[0], shape[2]).swapaxes(0, 1)


def _top_k_candidates(
    totals: np.ndarray, eligible: np.ndarray, top_k_spec: TopKSpec, symmetric: bool
) -> np.ndarray:
    """Return a mask of pairs that could be in the top k for their left item or, if symmetric, their right item."""
    n, x, y, xx, yy, xy = totals
    with np.errstate(all="ignore"):
        x_deviations = xx - x * x / n
        y_deviations = yy - y * y / n
        correlation = (xy - x * y / n) / (np.sqrt(x_deviations) * np.sqrt(y_deviations))
    eligible = eligible & (xx > 0) & (yy > 0)
    is_unstable = (x_deviations < CANCELLATION_THRESHOLD * xx) | (
        y_deviations < CANCELLATION_THRESHOLD * yy
    )
    scores = np.where(
        eligible & ~is_unstable,
        abs(correlation) if top_k_spec.either_sign else correlation,
        -np.inf,
    )

    def is_in_top_k(row_scores: np.ndarray) -> np.ndarray:
        # Keep k + 1, because a symmetric tile can pair an item with itself.
        kth = -min(top_k_spec.k + 1, row_scores.shape[1])
        return row_scores >= np.partition(row_scores, kth)[:, [kth]] - _TIE_TOLERANCE

    return eligible & (
        is_unstable | is_in_top_k(scores) | (symmetric and is_in_top_k(scores.T).T)
    )
