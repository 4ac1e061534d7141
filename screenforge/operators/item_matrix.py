"""A sparse matrix of samples by items, such as genes or drugs, partitioned into blocks of items."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.operators.joins import lookup_join
from screenforge.operators.numbering import number_rows
from screenforge.storage.scratch import materialize


@dataclass(frozen=True)
class TilingSettings:
    """Tuning parameters for partitioning the work. They do not affect results."""

    max_block_width: int = 1024
    min_blocks: int = 4
    samples_per_task: int = 50_000
    # Items present in less than this fraction of samples rarely co-occur, and are paired by prefix filtering.
    rare_share: float = 0.01
    # Samples with more rare items than this after prefix filtering fall back to tiled multiplication.
    max_prefix_items: int = 512
    blocks_per_salt: int = 16


@dataclass(frozen=True)
class ItemMatrix:
    """A sparse sample-by-item matrix whose items are indexed by ascending frequency."""

    items: DataFrame
    cells: DataFrame
    block_width: int
    n_blocks: int
    n_samples: int
    tiling: TilingSettings

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        item_col: str,
        value_col: str,
        min_samples: int,
        tiling: TilingSettings = TilingSettings(),
    ) -> "ItemMatrix":
        """Build the matrix from one finite value per ``sample_id`` and item, dropping items below ``min_samples``."""
        cells = cells.selectExpr(
            "sample_id", f"{item_col} AS item", f"double({value_col}) AS value"
        )
        cells = materialize(cells, "item-cells")
        # Values are summed relative to the item's smallest-magnitude value, which removes a large common offset
        # and, unlike the mean, is robust to outliers.
        item_stats = cells.groupBy("item").agg(
            F.expr("count(*) AS size"), F.expr("min_by(value, abs(value)) AS origin")
        )
        indexed_items = number_rows(
            item_stats.filter(f"size >= {min_samples}"), ["size", "item"], "item_no"
        )
        block_width = min(
            tiling.max_block_width, ceil(max(indexed_items.size, 1) / tiling.min_blocks)
        )
        n_samples = cells.agg(F.approx_count_distinct("sample_id")).first()[0]

        block_samples_sql = f"least(sum(size) OVER (PARTITION BY item_no DIV {block_width}), {n_samples})"
        layout = indexed_items.rows.selectExpr(
            "item",
            "item_no",
            "origin",
            f"ceil({block_samples_sql} / {tiling.samples_per_task}) AS shards",
        )
        indexed_cells = lookup_join(cells, layout, ["item"]).selectExpr(
            "sample_id",
            "item_no",
            "value AS reading",
            "value - origin AS value",
            "shards",
        )
        return cls(
            indexed_items.rows,
            indexed_cells,
            block_width,
            ceil(indexed_items.size / block_width),
            n_samples,
            tiling,
        )

    def segments(self, side: str) -> DataFrame:
        """Return one row per sample and block, with the block's cells as arrays."""
        cell_sql = f"struct(int(item_no % {self.block_width}) AS slot, value)"
        return (
            self.cells.withColumn("block", F.expr(f"item_no DIV {self.block_width}"))
            .groupBy("sample_id", "block", "shards")
            .agg(F.expr(f"collect_list({cell_sql}) AS cells"))
            .selectExpr(
                "sample_id",
                f"block AS {side}_block",
                f"shards AS {side}_shards",
                f"cells.slot AS {side}_slots",
                f"cells.value AS {side}_values",
            )
        )
