"""Per-key ridge regression on wide vectors shared by many keys, without building a width-by-width matrix.

Keys whose vectors fit in a task are solved directly, many keys per task, and each task receives each
vector once. Larger keys are solved together by distributed conjugate gradient, with one vector per id.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.functions.arrays import (
    iter_key_groups,
    flatten_lists,
    to_lists,
    to_matrix,
)
from screenforge.operators.conjugate_gradient import conjugate_gradient
from screenforge.operators.joins import HotKeys, lookup_join, union_all
from screenforge.operators.numbering import number_rows
from screenforge.operators.vectors import Vectors, sum_over_tasks
from screenforge.session import get_shuffle_partitions
from screenforge.storage.scratch import materialize

ENTRIES_PER_TASK = 16_000_000

_TOLERANCE = 1e-11
_MAX_KEYS_PER_BATCH = 512
_FIT_SCHEMA = "key string, id bigint, target double, fitted double, intercept double, weights array<double>"


def fit_wide_ridge(
    targets: DataFrame,
    vectors: Vectors,
    penalty: float,
    min_rows: int,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Fit a ridge model for each string ``key`` with at least ``min_rows`` rows.

    ``targets`` holds materialized rows of a ``key``, a vector ``id`` and a ``target``. Returns the rows of
    the fitted keys with their ``fitted`` value. One row per key also has the unpenalised ``intercept``
    and the ``weights``.
    """
    max_rows = max(entries_per_task // (vectors.width + 1), 1)
    key_counts = materialize(
        targets.groupBy("key").count().filter(f"count >= {min_rows}"), "key-sizes"
    )
    n_small_rows, n_large_keys = key_counts.selectExpr(
        f"sum(IF(count <= {max_rows}, count, 0))", f"count_if(count > {max_rows})"
    ).first()

    hot_keys = HotKeys(targets)
    small_df = lookup_join(
        targets,
        key_counts.filter(f"count <= {max_rows}"),
        ["key"],
        "left_semi",
        hot_keys=hot_keys,
    )
    fits = [
        _fit_in_tasks(small_df, vectors, penalty, ceil((n_small_rows or 0) / max_rows))
    ]
    if n_large_keys:
        large_keys = number_rows(
            key_counts.filter(f"count > {max_rows}").select("key"), ["key"], "number"
        ).rows
        batch_size = min(max_rows, _MAX_KEYS_PER_BATCH)
        for i in range(ceil(n_large_keys / batch_size)):
            slots = large_keys.filter(f"number DIV {batch_size} = {i}").selectExpr(
                "key", f"number % {batch_size} AS slot"
            )
            n_keys = min(batch_size, n_large_keys - i * batch_size)
            fits.append(
                _fit_distributed(
                    targets.join(F.broadcast(slots), "key"), n_keys, vectors, penalty
                )
            )
    return union_all(fits)


def _fit_in_tasks(
    targets: DataFrame, vectors: Vectors, penalty: float, n_buckets: int
) -> DataFrame:
    n_partitions = get_shuffle_partitions(targets.sparkSession)
    width = vectors.width
    targets = targets.withColumn(
        "bundle",
        F.pmod(F.xxhash64("key"), F.lit(max(n_buckets, n_partitions))).cast("int"),
    )
    required_vectors = targets.selectExpr(
        "bundle AS home", "id AS vector_id"
    ).distinct()
    required_vectors = required_vectors.join(
        vectors.rows.selectExpr("id AS vector_id", "vector"), "vector_id"
    )

    def fit_bucket(bucket_targets: pa.Table, bucket_vectors: pa.Table) -> pa.Table:
        bucket_vectors = bucket_vectors.sort_by("vector_id")
        ids = bucket_vectors["vector_id"].to_numpy()
        features = to_matrix(bucket_vectors["vector"], width)
        fits = []
        for _, group in iter_key_groups(
            bucket_targets.sort_by("key").to_batches(), ["key"]
        ):
            x = features[np.searchsorted(ids, group["id"])]
            y = group["target"].to_numpy()
            u, singular_values, vt = np.linalg.svd(
                x - x.mean(axis=0), full_matrices=False
            )
            weights = (
                (y - y.mean())
                @ u
                * singular_values
                / (singular_values**2 + penalty)
                @ vt
            )
            model = np.append(y.mean() - x.mean(axis=0) @ weights, weights)
            model_idx = pa.array(
                np.zeros(len(group), int), mask=np.arange(len(group)) > 0
            )
            fits.append(
                _build_fit_batch(group, model[0] + x @ weights, model[None], model_idx)
            )
        return pa.Table.from_batches(fits).combine_chunks()

    return (
        targets.repartitionById(n_partitions, F.col("bundle"))
        .groupBy("bundle")
        .cogroup(
            required_vectors.repartitionById(n_partitions, F.col("home")).groupBy(
                "home"
            )
        )
        .applyInArrow(fit_bucket, _FIT_SCHEMA)
    )


def _fit_distributed(
    targets: DataFrame, n_keys: int, vectors: Vectors, penalty: float
) -> DataFrame:
    """Fit a batch of keys with distributed conjugate gradient.

    ``targets`` has a ``slot`` index for each key. A model is stored as its intercept followed by its weights.
    """
    width = vectors.width
    first_ids = np.array(
        [min_id for _, min_id in sorted(targets.groupBy("slot").min("id").collect())]
    )
    targets_by_id = targets.groupBy("id").agg(
        F.expr("collect_list(struct(key, slot, target)) AS cells")
    )
    examples = materialize(targets_by_id.join(vectors.rows, "id"), "wide-examples")
    examples = examples.select(
        "id", "vector", "cells.key", "cells.slot", "cells.target"
    )

    def unpack_batch(batch: pa.RecordBatch) -> tuple:
        return np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["vector"], width)]
        ), flatten_lists(batch["slot"])

    def weighted_sum(weight_fn, power: int = 1) -> np.ndarray:
        """Return the weighted sum of each key's vectors, each raised element-wise to ``power``."""

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            x, indices = unpack_batch(batch)
            row_weights = np.zeros((len(batch), n_keys))
            row_weights[indices] = weight_fn(batch)
            return row_weights.T @ x**power

        return sum_over_tasks(
            examples.drop("id", "key"), lambda batches: sum(map(sum_batch, batches))
        )

    def predict(batch: pa.RecordBatch, models: np.ndarray) -> np.ndarray:
        x, indices = unpack_batch(batch)
        return (x @ models.T)[indices]

    penalties = np.append(0, np.full(width, penalty))
    models = conjugate_gradient(
        lambda coefs: weighted_sum(lambda batch: predict(batch, coefs))
        + penalties * coefs,
        weighted_sum(lambda batch: flatten_lists(batch["target"])[1]),
        weighted_sum(lambda batch: 1.0, power=2) + penalties,
        _TOLERANCE,
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, slots = flatten_lists(batch["slot"])
            ids = batch["id"].to_numpy()[row_indices]
            rows = pa.record_batch(
                {
                    "key": batch["key"].flatten(),
                    "id": ids,
                    "target": batch["target"].flatten(),
                }
            )
            yield _build_fit_batch(
                rows,
                predict(batch, models),
                models,
                pa.array(slots, mask=ids != first_ids[slots]),
            )

    return examples.mapInArrow(predict_partition, _FIT_SCHEMA)


def _build_fit_batch(
    rows: pa.RecordBatch, fitted: np.ndarray, models: np.ndarray, model_idx: pa.Array
) -> pa.RecordBatch:
    """Build an output batch. ``model_idx`` holds the index of the model to attach to each row, or null."""
    input_columns = {name: rows[name] for name in ("key", "id", "target")}
    intercepts = pa.array(models[:, 0]).take(model_idx)
    weights = to_lists(models[:, 1:]).take(model_idx)
    return pa.record_batch(
        input_columns | {"fitted": fitted, "intercept": intercepts, "weights": weights}
    )
