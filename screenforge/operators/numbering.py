"""Consecutive row numbering without a single-partition window."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.operators.bounded import collect_bounded, array_literal
from screenforge.session import get_shuffle_partitions
from screenforge.storage.scratch import materialize

MAX_RUNS = 2_000_000

# Approximate limit on the number of part files a task writes concurrently.
MAX_OPEN_PART_FILES = 400

# The part number in a Spark output file name, or 0 for any other file.
PART_NUMBER_SQL = "coalesce(try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)') AS INT), 0)"


class NumberedTable(NamedTuple):
    """A materialized table with rows numbered 0 to ``size - 1``, optionally stored in that order.

    If a ``section`` column is set, the sort order holds within each of its values. ``n_runs`` counts the
    runs of consecutive row numbers in the files.
    """

    rows: DataFrame
    size: int
    is_sorted: bool = False
    section: str | None = None
    n_runs: int = 0

    def in_pieces(self, row_number_col: str) -> DataFrame:
        """Split the rows into contiguous chunks, each within one partition and labeled by ``_piece``.

        The numbers in the label give the chunk order. Sorted files need no shuffle or sort unless a task
        would scan too many runs. Row numbers are consecutive, so range boundaries need no sampling pass.
        """
        if self.is_sorted and not self._is_scattered():
            key_sql = f"{self.section or 0}, {PART_NUMBER_SQL}, _metadata.file_name, _metadata.file_block_start"
            return self.rows.withColumn("_piece", F.expr(f"concat_ws('-', {key_sql})"))
        n_ranges = len(self.rows.inputFiles()) if self.is_sorted else 0
        n_partitions = max(get_shuffle_partitions(self.rows.sparkSession), n_ranges)
        partition_id = F.expr(
            f"int({row_number_col} DIV {self.size // n_partitions + 1})"
        )
        df = self.rows.withColumn("_piece", partition_id).repartitionById(
            n_partitions, F.col("_piece")
        )
        return df.sortWithinPartitions("_piece", row_number_col)

    def _is_scattered(self) -> bool:
        return (
            self.n_runs > MAX_OPEN_PART_FILES
            and self.n_runs > MAX_OPEN_PART_FILES * self.rows.rdd.getNumPartitions()
        )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> NumberedTable:
    """Number rows from 0 in ascending order, nulls last.

    Range partitioning uses all ``order_by`` columns, so a skewed leading column is spread over many
    partitions. The numbering is deterministic if those columns form a unique key.
    """
    return number_range_partitions(range_partition(df, order_by), order_by, output_col)


def range_partition(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition the rows by ``keys`` in ascending order, nulls last.

    Aggregations and windows on these keys, or a superset of them, preserve the partitioning.
    """
    order = [F.asc_nulls_last(key) for key in keys]
    return (
        df.repartitionByRange(n_partitions, *order)
        if n_partitions
        else df.repartitionByRange(*order)
    )


def number_range_partitions(
    df: DataFrame, keys: Sequence[str], output_col: str, section: str | None = None
) -> NumberedTable:
    """Number rows from 0, ordered by ``section`` and then ``keys``, without a shuffle.

    The input must already be partitioned on ``keys`` by ``range_partition``. ``section`` names a
    low-cardinality, zero-based integer column, such as the dataset rank. Any partition may contain rows
    from every section.
    """
    order = [F.asc_nulls_last(column) for column in filter(None, [section, *keys])]
    run_cols = {
        "_section": F.col(section) if section else F.lit(0),
        "_range": F.spark_partition_id(),
    }
    materialized, runs = _materialize_runs(
        df.sortWithinPartitions(*order).withColumns(run_cols), list(run_cols)
    )
    sections, partition_ids, first_ids, sizes = (
        column.to_numpy() for column in runs.columns
    )
    offsets = np.zeros(
        (sections.max(initial=0) + 1, partition_ids.max(initial=0) + 1), np.int64
    )
    offsets[sections, partition_ids] = sizes.cumsum() - sizes - first_ids
    offset = array_literal(offsets.ravel().tolist(), "array<bigint>")[
        F.col("_section") * offsets.shape[1] + F.col("_range")
    ]
    numbered = materialized.withColumn(output_col, F.col("_place") + offset).drop(
        *run_cols, "_place"
    )
    return NumberedTable(
        numbered, int(sizes.sum()), is_sorted=True, section=section, n_runs=len(runs)
    )


def number_lines(
    lines: DataFrame, output_col: str, per_file: bool = False
) -> NumberedTable:
    """Number the rows of a file scan from 0 in part-file order, without a shuffle.

    Numbering restarts in each file if ``per_file`` is set. The result includes each row's source ``_path``.
    """
    run_cols = {
        "_piece": F.expr(PART_NUMBER_SQL),
        "_path": F.col("_metadata.file_path"),
    }
    run_cols["_block"] = F.col("_metadata.file_block_start")
    materialized, runs = _materialize_runs(lines.withColumns(run_cols), list(run_cols))
    paths, first_ids, sizes = (
        runs[column].to_numpy() for column in ("_path", "first", "size")
    )
    starts = sizes.cumsum() - sizes
    if per_file:
        starts = starts - np.maximum.accumulate(
            np.where(paths != np.roll(paths, 1), starts, 0)
        )
    offsets = runs.select(["_path", "_block"]).append_column(
        "_shift", pa.array(starts - first_ids)
    )
    numbered = materialized.join(
        F.broadcast(lines.sparkSession.createDataFrame(offsets)), ["_path", "_block"]
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(output_col)
    return NumberedTable(
        numbered.select(*lines.columns, "_path", row_number), int(sizes.sum())
    )


def _materialize_runs(df: DataFrame, run_keys: list[str]) -> tuple[DataFrame, pa.Table]:
    """Materialize rows with an increasing ``_place`` ID, and collect each run's ``first`` ID and ``size`` in order.

    A run is a sequence of consecutive rows in one partition. Rows are materialized before they are
    counted, so losing an executor cannot change row numbers that were already assigned.
    """
    materialized = materialize(
        df.withColumn("_place", F.monotonically_increasing_id()), "numbered"
    )
    runs = materialized.groupBy(run_keys).agg(
        F.min("_place").alias("first"), F.count("*").alias("size")
    )
    return materialized, collect_bounded(runs, MAX_RUNS, "runs of rows").sort_by(
        [(key, "ascending") for key in run_keys]
    )
