"""High-cardinality aggregation with bounded memory per task."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.session import get_shuffle_partitions

ROWS_PER_TASK = 1_000_000

# Counting rows per hash bin detects hot keys with a negligible shuffle.
_NUM_BINS = 1_024


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], memory_factor: int = 1
) -> DataFrame:
    """Hash-partition ``rows`` by ``keys``, scaling the partition count with the row count.

    Aggregations and windows on those keys, or a superset, then need no shuffle. By default Spark would run a
    map-side partial aggregation, which fills task memory and saves nothing if few rows share a group.
    The input is returned unchanged if it fits in one task, or if a hot key would overload a task.

    ``memory_factor`` is how many row copies a task holds in sorts and hash tables; partitions shrink accordingly.
    """
    n_partitions = estimate_num_partitions(rows, keys, memory_factor)
    return rows.repartition(n_partitions, *keys) if n_partitions else rows


def aggregate_skew_aware(
    rows: DataFrame,
    keys: Sequence[str],
    subkeys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    memory_factor: int = 1,
) -> DataFrame:
    """Partition as in ``repartition_by_keys`` and apply ``aggregate``.

    ``aggregate`` must group by at least ``keys`` and ``subkeys``. If a hot key would overload a task, the rows
    are first partitioned and aggregated by both, so task size stays bounded under skew.
    """
    n_partitions, has_hot_key = _estimate_partitioning(rows, keys, memory_factor)
    if has_hot_key:
        return aggregate(
            repartition_by_keys(rows, [*keys, *subkeys], memory_factor)
        ).repartition(n_partitions, *keys)
    return aggregate(rows.repartition(n_partitions, *keys) if n_partitions else rows)


def estimate_num_partitions(
    rows: DataFrame, keys: Sequence[str], memory_factor: int = 1
) -> int | None:
    """Return the partition count for a shuffle on ``keys``, or None if the rows fit in one task or a key is hot."""
    n_partitions, has_hot_key = _estimate_partitioning(rows, keys, memory_factor)
    return None if has_hot_key else n_partitions


def _estimate_partitioning(
    rows: DataFrame, keys: Sequence[str], memory_factor: int
) -> tuple[int | None, bool]:
    """Return the partition count (None if the rows fit in one task) and whether a hot key would overload a task."""
    bin_counts = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(_NUM_BINS))).count()
    n_rows, max_bin_size = (
        size or 0 for size in bin_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if n_rows <= ROWS_PER_TASK:
        return None, False
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        ceil(memory_factor * n_rows / ROWS_PER_TASK),
    )
    return n_partitions, max_bin_size > ROWS_PER_TASK + 2 * n_rows / _NUM_BINS
