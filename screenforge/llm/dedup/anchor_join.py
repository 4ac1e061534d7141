"""Hamming-distance similarity join that compares fingerprints at shared anchors.

Each fingerprint is indexed at its home anchor (the build side) and probes the anchors within its search
radius (the probe side, flagged as ``visiting``). Matching is symmetric, so it only needs to probe its home
and higher-numbered anchors: about 150 for a three-bit threshold. Anchors are hashed into buckets, and
replicas are shuffled as one array per bucket. A task holds one bucket's build side in memory and streams
the probe side against it. A skewed bucket, e.g. from a large cluster of near-duplicates, is split into
parts that each receive all of its probes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.llm.dedup.covering_code import N_ANCHORS, AnchorCode
from screenforge.llm.dedup.residents import BucketIndex
from screenforge.llm.kernels import slices
from screenforge.operators.joins import lookup_join
from screenforge.storage.scratch import materialize

INDEXED_PER_TASK = 200_000

_REPLICAS_SCHEMA = (
    "bucket int, visiting boolean, anchors array<int>, fingerprints array<bigint>"
)
_LINKS_SCHEMA = "a bigint, b bigint"
_BUCKETS_PER_TASK = 4
_FINGERPRINTS_PER_BATCH = 8192
_LINKS_PER_BATCH = 1 << 20


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    residents_per_task: int = INDEXED_PER_TASK,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and distinct. Each bucket emits a spanning forest, so the edge
    count of a dense cluster is linear in its size rather than quadratic. The forests are then merged in
    bounded batches, which eliminates most iterations of the connected components step.
    """
    spark = fingerprints.sparkSession
    # Each task emits a row per bucket, so both counts scale with data size, not the shuffle partition count.
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(fingerprints.count() / residents_per_task),
    )
    replicate = partial(
        _replicate,
        AnchorCode(max_distance),
        min(N_ANCHORS, _BUCKETS_PER_TASK * n_tasks),
    )

    fingerprints = fingerprints.select("fingerprint").repartition(n_tasks)
    build_df = materialize(
        fingerprints.mapInArrow(partial(replicate, False), _REPLICAS_SCHEMA),
        "residents",
    )
    probe_df = fingerprints.mapInArrow(partial(replicate, True), _REPLICAS_SCHEMA)
    n_parts = F.ceil(F.sum(F.size("anchors")) / residents_per_task).cast("int")
    skewed_buckets_df = (
        build_df.groupBy("bucket").agg(n_parts.alias("n_parts")).filter("n_parts > 1")
    )
    edges_df = materialize(
        lookup_join(
            build_df.union(probe_df),
            skewed_buckets_df,
            ["bucket"],
            "left",
            salt_by=["fingerprints"],
        )
        .fillna({"n_parts": 1})
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .repartitionById(_BUCKETS_PER_TASK * n_tasks, F.col("bucket") + F.col("part"))
        .sortWithinPartitions("bucket", "part", "visiting")
        .mapInArrow(partial(_link_buckets, max_distance), _LINKS_SCHEMA),
        "links",
    )
    return edges_df.coalesce(edges_df.count() // _LINKS_PER_BATCH + 1).mapInArrow(
        _merge_forests, _LINKS_SCHEMA
    )


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2-by-n edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    forest = np.stack([nodes, nodes[roots]])
    return forest[:, forest[0] != forest[1]]


def _hash_to_slots(values: np.ndarray, n_slots: int) -> np.ndarray:
    """Map integers to ``n_slots`` slots using Fibonacci hashing."""
    return (
        (values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32) % n_slots
    ).astype(np.int32)


def _replicate(
    code: AnchorCode, n_buckets: int, visiting: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(
        slices(batch, 8 * _FINGERPRINTS_PER_BATCH) for batch in batches
    ):
        fingerprints = batch["fingerprint"].to_numpy()
        anchors = code.homes(fingerprints)
        if visiting:
            rows, nearby_anchors = code.in_reach(fingerprints)
            should_probe = nearby_anchors >= anchors[rows]
            anchors = nearby_anchors[should_probe]
            fingerprints = fingerprints[rows[should_probe]]
        buckets = _hash_to_slots(anchors, n_buckets)
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
        offsets = np.append(starts, len(order)).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": buckets[order[starts]],
                "visiting": np.full(len(starts), visiting),
                "anchors": pa.ListArray.from_arrays(offsets, anchors[order]),
                "fingerprints": pa.ListArray.from_arrays(offsets, fingerprints[order]),
            }
        )


def _iter_replica_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(bucket_key, visiting, anchors, fingerprints)`` per run of rows with equal bucket, part and side."""
    for batch in chain.from_iterable(map(slices, batches)):
        keys = zip(
            *(
                batch[name].to_pylist()
                for name in ("bucket", "part", "n_parts", "visiting")
            )
        )
        start = 0
        for (*bucket_key, visiting), rows in groupby(keys):
            run = batch.slice(start, len(list(rows)))
            start += len(run)
            yield bucket_key, visiting, *(
                run[name].flatten().to_numpy() for name in ("anchors", "fingerprints")
            )


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (_, part, n_parts), runs in groupby(
        _iter_replica_groups(batches), key=lambda run: run[0]
    ):
        forest = np.empty((2, 0), np.int64)
        index = BucketIndex(*np.empty((2, 0), np.int64), max_distance)
        for visiting, side_runs in groupby(runs, key=lambda run: run[1]):
            replica_batches = (np.stack(run[2:]) for run in side_runs)
            if not visiting:
                build_replicas = np.hstack(
                    [
                        run[:, _hash_to_slots(run[1], n_parts) == part]
                        for run in replica_batches
                    ]
                )
                index = BucketIndex(*build_replicas, max_distance)
                continue
            for replicas in replica_batches:
                for edges in index.close_pairs(*replicas):
                    forest = spanning_forest(np.hstack([forest, edges]))
        if forest.size:
            yield pa.record_batch({"a": forest[0], "b": forest[1]})


def _merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered := list(_take_rows(batches, _LINKS_PER_BATCH)):
        forest = spanning_forest(
            np.hstack([np.stack(batch.columns) for batch in buffered])
        )
        yield pa.record_batch({"a": forest[0], "b": forest[1]})


def _take_rows(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches until they total at least ``n_rows`` rows or the input is exhausted."""
    while n_rows > 0 and (batch := next(batches, None)) is not None:
        n_rows -= len(batch)
        yield batch
