"""Reproducible random draws and their exact order statistics, computed without a full sort.

A sampling unit's draw is a 64-bit hash of the seed and the unit, so it does not depend on row order or
partitioning. Sampling exactly ``k`` of ``n`` units requires the ``k``-th smallest draw. Draws are
uniform, so it lies in a narrow band around ``k / n`` of their range: draws below the band are
only counted, and the roughly ``8 * sqrt(n)`` inside it are sorted. See Meng, "Scalable Simple Random
Sampling and Stratified Sampling", ICML 2013.
"""

from collections.abc import Iterable
from math import sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenforge.operators.bounded import create_small_df

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Half-width of the search band, in units of 1 / sqrt(n). It misses about one order statistic in 10**13.
BAND_RADIUS = 4.0


class OrderStatistic(NamedTuple):
    """A query for the ``k``-th smallest draw (1-based) among the ``n`` units of a group."""

    group: str
    seed: int
    k: int
    n: int


def random_draw_sql(seed: int | str, unit: str) -> str:
    """Return the SQL expression for a unit's deterministic random draw."""
    return f"xxhash64(bigint({seed}), {unit})"


def find_order_statistics(
    units: DataFrame, queries: Iterable[OrderStatistic], radius: float = BAND_RADIUS
) -> dict[OrderStatistic, int]:
    """Return the draw for each order statistic, given ``units`` with the columns ``group`` and ``unit``.

    All queries run in one pass. Any that fall outside their search band are retried with a wider one.
    """
    queries = list(dict.fromkeys(queries))
    if not queries:
        return {}
    bounds = [_search_bounds(query, radius) for query in queries]
    queries_df = create_small_df(
        units.sparkSession,
        [
            (index, query.group, query.seed, query.k, *bounds[index])
            for index, query in enumerate(queries)
        ],
        "cut int, group string, seed bigint, k bigint, low bigint, high bigint",
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("cut").orderBy("draw"))
    candidates = (
        units.join(F.broadcast(queries_df), "group")
        .withColumn("draw", F.expr(f"greatest({random_draw_sql('seed', 'unit')}, low)"))
        .filter("draw <= high")
        .groupBy("cut", "k", "draw")
        .count()
        .withColumn("place", cumulative_count)
        .filter("place >= k")
        .groupBy("cut")
        .agg(F.min("draw"))
        .collect()
    )
    resolved = {
        queries[index]: draw for index, draw in candidates if draw > bounds[index][0]
    }
    unresolved = [query for query in queries if query not in resolved]
    if any(
        _search_bounds(query, radius) == (_LOWEST, _HIGHEST) for query in unresolved
    ):
        raise ValueError("a group has fewer units than its cut asks for")
    return resolved | find_order_statistics(units, unresolved, 4 * radius)


def _search_bounds(query: OrderStatistic, radius: float) -> tuple[int, int]:
    center = _LOWEST + 2**64 * query.k // query.n
    half_width = int(2**64 * radius / sqrt(query.n))
    return max(center - half_width, _LOWEST), min(center + half_width, _HIGHEST)
