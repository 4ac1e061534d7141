"""Top-k lists, ranks and exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenforge.operators.numbering import number_rows


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; ``dropDuplicates`` keeps an arbitrary one."""
    value_cols = [column for column in df.columns if column not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def top_k(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with a one-based rank in ``rank_col``.

    Spark applies the limit within each partition before the shuffle, so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def tie_ranges(
    df: DataFrame, order_by: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return the zero-based ``first_place`` and ``last_place`` of each distinct ``order_by`` value.

    ``id_cols`` breaks ties, so a large group of equal values can be sorted across many partitions.
    """
    columns = [*order_by, *id_cols]
    numbered = number_rows(df.select(columns), columns, "place").rows
    return numbered.groupBy(*order_by).agg(
        F.min("place").alias("first_place"), F.max("place").alias("last_place")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    id_cols: Sequence[str],
) -> DataFrame:
    """Compute linearly interpolated quantiles per key, with one column per entry in ``probabilities``.

    Spark's ``percentile`` buffers an entire group in one task. This instead sorts all groups globally
    and joins on row number to fetch only the values on either side of each quantile.
    """
    columns = [*keys, value_col, *id_cols]
    numbered = number_rows(df.select(columns), columns, "place").rows
    positions = ", ".join(
        f"{probability}D * (size - 1)" for probability in probabilities.values()
    )
    quantile_bounds = (
        numbered.groupBy(*keys)
        .agg(F.min("place").alias("start"), F.count("*").alias("size"))
        .selectExpr(
            *keys, "start", f"posexplode(array({positions})) AS (quantile, position)"
        )
        .selectExpr(
            *keys,
            "quantile",
            "position - floor(position) AS share",
            "explode(sequence(start + floor(position), start + ceil(position))) AS place",
        )
    )

    def interpolate(quantile_index: int) -> Column:
        filter_clause = f"FILTER (WHERE quantile = {quantile_index})"
        low = f"min({value_col}) {filter_clause}"
        high = f"max({value_col}) {filter_clause}"
        return F.expr(f"{low} + max(share) {filter_clause} * ({high} - {low})")

    return (
        quantile_bounds.join(numbered.select("place", value_col), "place")
        .groupBy(*keys)
        .agg(
            *[
                interpolate(index).alias(name)
                for index, name in enumerate(probabilities)
            ]
        )
    )
