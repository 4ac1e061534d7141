"""Exact pairwise statistics for items, such as genes or drugs, over their shared samples.

Joining matrix cells on sample ID would produce one row per pair per sample. The same sums are the
entries of a matrix product, so they are computed by tiled matrix multiplication. Only pairs of rare
items and pairs affected by catastrophic cancellation are computed directly from their cells.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenforge.functions.statistics import round_for_ranking, squared_deviations
from screenforge.operators.item_matrix import ItemMatrix
from screenforge.operators.joins import HotKeys, lookup_join, salted_join, union_all
from screenforge.operators.ranking import top_k
from screenforge.operators.tiles import (
    CANCELLATION_THRESHOLD,
    EXCLUSION_WEIGHT,
    TopKSpec,
    tile_sums,
)
from screenforge.storage.scratch import materialize


def cross_moments(
    left: ItemMatrix,
    right: ItemMatrix,
    min_shared: int,
    top_k_spec: TopKSpec | None = None,
) -> DataFrame:
    """Compute moments for each pair of ``left`` and ``right`` items with at least ``min_shared`` shared samples.

    Each row has both sides' ``_mean`` and sum of squared ``_deviations``, their ``co_deviations``, and
    ``pearson`` (null if either side is constant), all over the ``n_samples`` shared samples. ``left_size``
    and ``right_size`` are the items' total sample counts. Pass the sparser matrix as ``left``.
    """
    tiles = _build_tiles(left, right.segments("right"))
    return _compute_moments(
        tile_sums(tiles, left, right, min_shared, top_k_spec), left, right, min_shared
    )


def pairwise_moments(
    matrix: ItemMatrix, min_shared: int, top_k_spec: TopKSpec | None = None
) -> DataFrame:
    """Compute the same statistics as ``cross_moments`` for each unordered pair of distinct items in one matrix."""
    n_rare = matrix.items.filter(
        f"size < {matrix.tiling.rare_share * matrix.n_samples}"
    ).count()
    n_rare_blocks = n_rare // matrix.block_width
    sums = [_pairwise_sums(matrix, n_rare_blocks, min_shared, top_k_spec)]
    candidates = None
    if n_rare_blocks:
        candidates, hot_cells = _find_rare_item_pairs(
            matrix, n_rare_blocks * matrix.block_width, min_shared
        )
        if hot_cells is not None:
            sums.append(
                _pairwise_sums(
                    replace(matrix, cells=hot_cells),
                    0,
                    min_shared,
                    top_k_spec,
                    candidates,
                )
            )
    return _compute_moments(union_all(sums), matrix, matrix, min_shared, candidates)


def top_cross_correlations(
    left: ItemMatrix, right: ItemMatrix, min_shared: int, top_k_spec: TopKSpec
) -> DataFrame:
    """Return the most correlated ``right`` items for each ``left`` item, with their moments and ``rank``."""
    return _rank_by_correlation(
        cross_moments(left, right, min_shared, top_k_spec), top_k_spec
    )


def top_pairwise_correlations(
    matrix: ItemMatrix, min_shared: int, top_k_spec: TopKSpec
) -> DataFrame:
    """Return each item's top correlations as ``left``, ``rank``, ``right``, ``n_samples`` and ``pearson``."""
    symmetric_pairs = pairwise_moments(matrix, min_shared, top_k_spec).selectExpr(
        "stack(2, left, right, right, left) AS (left, right)", "n_samples", "pearson"
    )
    return _rank_by_correlation(symmetric_pairs, top_k_spec).select(
        "left", "rank", "right", "n_samples", "pearson"
    )


def _rank_by_correlation(pairs: DataFrame, top_k_spec: TopKSpec) -> DataFrame:
    score = round_for_ranking("abs(pearson)" if top_k_spec.either_sign else "pearson")
    return top_k(
        pairs.filter("pearson IS NOT NULL"),
        ["left"],
        [score.desc(), "right"],
        top_k_spec.k,
        "rank",
    )


def _build_tiles(left: ItemMatrix, right_segments: DataFrame) -> DataFrame:
    """Join left and right segments on sample ID, salting by block for samples that span many blocks."""
    segments = left.segments("left").withColumn("weight", F.lit(1.0))
    limit = left.tiling.blocks_per_salt
    if left.n_blocks <= limit:
        return segments.join(right_segments, "sample_id")
    segments = materialize(segments, "segments")
    return salted_join(
        segments,
        right_segments,
        ["sample_id"],
        "inner",
        ["left_block"],
        HotKeys(segments, limit),
    )


def _pairwise_sums(
    matrix: ItemMatrix,
    first_block: int,
    min_shared: int,
    top_k_spec: TopKSpec | None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Compute sums for pairs whose more frequent item is in ``first_block`` or later, except those in ``exclude``."""
    right_segments = matrix.segments("right").filter(f"right_block >= {first_block}")
    tiles = _build_tiles(matrix, right_segments).filter("left_block <= right_block")
    if exclude is not None:
        width = matrix.block_width
        shards = matrix.cells.selectExpr(
            f"item_no DIV {width} AS left_block", "shards AS left_shards"
        ).distinct()
        for side in ("left", "right"):
            exclude = exclude.selectExpr(
                "*",
                f"{side}_no DIV {width} AS {side}_block",
                f"array(int({side}_no % {width})) AS {side}_slots",
                f"array(0D) AS {side}_values",
            ).drop(f"{side}_no")
        tiles = union_all(
            [
                tiles,
                exclude.join(shards, "left_block").withColumn(
                    "weight", F.lit(EXCLUSION_WEIGHT)
                ),
            ]
        )
    return tile_sums(tiles, matrix, matrix, min_shared, top_k_spec).filter(
        "left_no < right_no"
    )


def _find_rare_item_pairs(
    matrix: ItemMatrix, n_rare: int, min_shared: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return candidate pairs of rare items, whose tiles would be very sparse, and any cells that still need tiling.

    Uses the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
    Cleaning", ICDE 2006. Two items with ``min_shared`` shared samples still share two after each drops
    its ``min_shared - 2`` most frequent samples. No pair is therefore missed, even though a sample
    that was tested with every item generates no candidates.

    Samples that would still generate too many candidates are *hot*, as are items with a hot sample in
    their prefix (``is_busy``). Two hot items need only one shared non-hot sample to become a candidate.
    If they have none, the cells of the hot samples fully determine their statistics.
    """
    cells = matrix.cells.filter(f"item_no < {n_rare}")
    frequencies = cells.groupBy("sample_id").agg(F.count("*").alias("load"))
    n_dropped = max(min_shared - 2, 0)
    in_prefix = (
        F.row_number().over(
            Window.partitionBy("item_no").orderBy(F.desc("load"), "sample_id")
        )
        > n_dropped
    )
    cells = materialize(
        lookup_join(cells, frequencies, ["sample_id"]).withColumn("is_kept", in_prefix),
        "rare-cells",
    )

    prefixes = cells.filter("is_kept")
    hot_samples = (
        prefixes.groupBy("sample_id", "load")
        .count()
        .filter(f"count > {matrix.tiling.max_prefix_items}")
    )
    hot_threshold = hot_samples.agg(F.min("load")).first()[0]
    hot_cells = None
    if hot_threshold is None:
        prefixes = prefixes.withColumn("is_busy", F.lit(False))
    else:
        hot_items = (
            prefixes.filter(f"load >= {hot_threshold}")
            .selectExpr("item_no", "true AS is_busy")
            .distinct()
        )
        hot_cells = cells.filter(f"load >= {hot_threshold}").join(
            hot_items, "item_no", "left_semi"
        )
        prefixes = prefixes.filter(f"load < {hot_threshold}").join(
            hot_items, "item_no", "left"
        )

    sides = (
        prefixes.selectExpr("sample_id", f"item_no AS {s}_no", f"is_busy AS {s}_busy")
        for s in ("left", "right")
    )
    candidates = (
        next(sides)
        .join(next(sides), "sample_id")
        .filter("left_no < right_no")
        .groupBy("left_no", "right_no")
        .agg(
            F.expr(
                f"count(*) >= {min_shared - n_dropped} OR bool_or(left_busy AND right_busy) AS is_candidate"
            )
        )
    )
    return candidates.filter("is_candidate").drop("is_candidate"), hot_cells


def _compute_moments(
    sums: DataFrame,
    left: ItemMatrix,
    right: ItemMatrix,
    min_shared: int,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Derive moments from ``sums`` where numerically stable, and from cells for other pairs and ``candidates``."""
    sums = materialize(sums, "pair-sums")
    deviations = {x: f"sum_{x}{x} - sum_{x} * sum_{x} / n" for x in "xy"}
    is_unstable = F.expr(
        " OR ".join(
            f"{deviations[x]} < {CANCELLATION_THRESHOLD} * sum_{x}{x}" for x in "xy"
        )
    )
    moments = _join_items(sums.filter(~is_unstable), left, right).selectExpr(
        "left",
        "right",
        "left_size",
        "right_size",
        "bigint(n) AS n_samples",
        "left_origin + sum_x / n AS left_mean",
        "right_origin + sum_y / n AS right_mean",
        f"{deviations['x']} AS left_deviations",
        f"{deviations['y']} AS right_deviations",
        "sum_xy - sum_x * sum_y / n AS co_deviations",
    )
    pairs = sums.filter(is_unstable).select("left_no", "right_no")
    if candidates is not None:
        pairs = materialize(pairs.union(candidates), "single-pairs")
    if not pairs.isEmpty():
        exact = _exact_moments(pairs, left, right).filter(f"n_samples >= {min_shared}")
        moments = moments.union(_join_items(exact, left, right).select(moments.columns))
    pearson = (
        "try_divide(co_deviations, sqrt(left_deviations) * sqrt(right_deviations))"
    )
    return moments.withColumn("pearson", F.expr(pearson))


def _exact_moments(pairs: DataFrame, left: ItemMatrix, right: ItemMatrix) -> DataFrame:
    """Compute moments directly from cells, detecting constant sides by their min and max over shared samples."""
    left_cells = left.cells.selectExpr(
        "sample_id", "item_no AS left_no", "reading AS x"
    )
    right_cells = right.cells.selectExpr(
        "sample_id", "item_no AS right_no", "reading AS y"
    )
    hot_keys = HotKeys(pairs, left.tiling.max_prefix_items)
    return (
        salted_join(pairs, left_cells, ["left_no"], "inner", ["right_no"], hot_keys)
        .join(right_cells, ["right_no", "sample_id"])
        .groupBy("left_no", "right_no")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr("avg(x) AS left_mean"),
            F.expr("avg(y) AS right_mean"),
            squared_deviations("x").alias("left_deviations"),
            squared_deviations("y").alias("right_deviations"),
            F.expr("covar_pop(x, y) * count(*) AS co_deviations"),
        )
    )


def _join_items(pairs: DataFrame, left: ItemMatrix, right: ItemMatrix) -> DataFrame:
    for side, matrix in (("left", left), ("right", right)):
        columns = (
            f"item_no AS {side}_no",
            f"item AS {side}",
            f"size AS {side}_size",
            f"origin AS {side}_origin",
        )
        pairs = pairs.join(matrix.items.selectExpr(*columns), f"{side}_no")
    return pairs
