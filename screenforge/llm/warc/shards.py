"""Deterministic range partitioning into shards of roughly equal size.

Spark's range partitioner samples randomly, so its boundaries vary with the input partitioning and
between runs. This module samples rows by a hash of the key instead.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.operators.bounded import collect_bounded

# At this limit, shards grow in size rather than number, which caps the sample size and boundary count.
MAX_SHARDS = 1 << 15

_PROBES_PER_SHARD = 32


@dataclass(frozen=True)
class ShardRanges:
    """Shard boundaries: the first key of each shard after the first, ascending. Keys must not contain commas."""

    cuts: list[str]

    @classmethod
    def of(cls, df: DataFrame, shard_bytes: int, min_shards: int) -> "ShardRanges":
        """Compute shard ranges for ``df``, which must have a string ``key`` and a positive ``size`` column."""
        total_bytes = df.agg(F.sum("size")).first()[0]
        if not total_bytes:
            return cls([])
        n_shards = min(max(min_shards, ceil(total_bytes / shard_bytes)), MAX_SHARDS)
        sample_interval = ceil(total_bytes / (n_shards * _PROBES_PER_SHARD))
        samples = (
            df.filter(F.pmod(F.xxhash64("key"), F.lit(sample_interval)) < F.col("size"))
            .groupBy("key")
            .agg(F.sum(F.greatest("size", F.lit(sample_interval))).alias("weight"))
        )
        samples = collect_bounded(
            samples, 2 * MAX_SHARDS * _PROBES_PER_SHARD, "probes"
        ).sort_by("key")
        weights = samples["weight"].to_numpy()
        shard_ids = np.floor(
            (np.cumsum(weights) - weights) / max(weights.sum(), 1) * n_shards
        )
        return cls(
            samples["key"].take(np.flatnonzero(np.diff(shard_ids)) + 1).to_pylist()
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def shard_of(self, key: Column) -> Column:
        """Return the shard id: the number of boundaries at or before ``key``, found by binary search."""
        boundaries = F.split(F.lit(",".join(self.cuts)), ",")
        strides = F.lit(
            [1 << power for power in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance(shard: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, shard + stride - 1) <= key, shard + stride
            ).otherwise(shard)

        return F.aggregate(strides.cast("array<int>"), F.lit(0), advance)
