"""Scalar column expressions for readings and ids."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_LABEL_PREFIX = "SAMPLE_ID_"

# Copy ratio bin edges and their calls: deep deletion, loss, normal, gain, amplification.
COPY_RATIO_EDGES = (0, 0.5210507, 0.7311832, 1.214125, 1.422233, 2)
COPY_NUMBER_CALLS = (-2, -1, 0, 1, 2)


def sample_label(id_column: str = "sample_id") -> Column:
    """Build the label that identifies a sample in every benchmark file."""
    return F.expr(
        f"'{SAMPLE_LABEL_PREFIX}' || CAST({id_column} AS BIGINT) AS sample_label"
    )


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, since aggregates skip nulls but propagate NaN."""
    return F.expr(f"nanvl({column}, NULL)")


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"abs({column}) < double('Infinity')")


def validate_bins(edges: Sequence[float], labels: Sequence[int]) -> None:
    if (
        not labels
        or len(edges) != len(labels) + 1
        or not all(low < high for low, high in pairwise(edges))
    ):
        raise ValueError("edges must rise and be one more than the labels")


def discretize(value: Column, edges: Sequence[float], labels: Sequence[int]) -> Column:
    """Return the label of the bin containing ``value``, or null if it is out of range.

    Bins are right-inclusive, and the first bin also includes its lower edge.
    """
    validate_bins(edges, labels)
    binned = F.when(value < edges[0], None)
    for upper_edge, label in zip(edges[1:], labels):
        binned = binned.when(value <= upper_edge, label)
    return binned


def copy_number_call(copy_ratio: Column) -> Column:
    """Discretize a copy ratio into a call from -2 to 2; return null for ratios outside [0, 2]."""
    return discretize(copy_ratio, COPY_RATIO_EDGES, COPY_NUMBER_CALLS)
