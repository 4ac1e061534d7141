"""Arrow UDF helpers for processing text columns in slices of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bytes_of(column: str = "text") -> Column:
    """Return ``text_of(column)`` as UTF-8 bytes."""
    return text_of(column).cast("binary")


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def slices(batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Yield consecutive slices of ``batch`` of at most ``max_bytes``. A single row may exceed the limit."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slices(batch[: len(batch) // 2], max_bytes)
        yield from slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def make_slice_udf(
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls ``kernel_factory`` once per task and applies the kernel to each slice."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, slices(batch, max_bytes))
            # Workers are reused across tasks and would otherwise hold their peak batch memory while idle.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimiser does not re-evaluate the UDF in every expression that uses it.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def make_value_udf(
    kernel_factory: Callable[[], Callable[[Any], Any]], return_type: str
) -> Callable[[Column], Column]:
    """Build a UDF like ``make_slice_udf``, for a kernel that processes one value at a time."""
    arrow_return_type = arrow_type(return_type)

    def make_slice_kernel() -> Callable[[pa.Array], pa.Array]:
        kernel = kernel_factory()
        return lambda values: pa.array(
            [kernel(value) for value in values.to_pylist()], arrow_return_type
        )

    return make_slice_udf(make_slice_kernel, return_type)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )
