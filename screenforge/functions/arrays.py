"""Vectorized conversions of array columns between Spark, Arrow and NumPy."""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRIES_PER_SLICE = 500_000


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def flatten_lists(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow array of variable-length lists into parent row indices and values."""
    return (
        pc.list_parent_indices(list_array).to_numpy(),
        pc.list_flatten(list_array).to_numpy(),
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows, with enough precision for ranking."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two array columns."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )


def array_sum(column: str) -> Column:
    """Aggregate arrays of equal length into their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def slice_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the size of a matrix with ``width`` values per row."""
    n_rows = max(ENTRIES_PER_SLICE // max(width, 1), 1)
    return (
        batch[start : start + n_rows]
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def iter_key_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key, rows)`` for consecutive rows with equal non-null keys. Efficient for many small groups."""
    for key, chunks in groupby(iter_key_group_chunks(batches, keys), itemgetter(0)):
        yield key, pa.concat_batches([chunk for _, chunk in chunks])


def iter_key_group_chunks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Like ``iter_key_groups``, but split at batch boundaries to avoid buffering a large group in memory."""
    for batch in filter(len, batches):
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        key_values = zip(*(batch[key].take(starts).to_pylist() for key in keys))
        yield from zip(
            key_values,
            (batch[start:end] for start, end in pairwise([*starts, len(batch)])),
        )
