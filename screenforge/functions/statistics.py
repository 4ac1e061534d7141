"""Statistical aggregates with well-defined results on constant input.

Constant columns are detected by comparing min and max. Floating-point error can make their computed
variance slightly nonzero, and when it is exactly zero Spark's built-in ``corr`` raises in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DECIMALS = 9


def pearson(x: str, y: str, min_rows: int = 2) -> Column:
    """Compute the correlation of two columns with nulls in the same rows; null if either is constant."""
    return F.expr(
        f"""IF(count({x}) >= {min_rows} AND min({x}) < max({x}) AND min({y}) < max({y}),
               try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"""
    )


def slope(y: str, on: str) -> Column:
    """Compute the least-squares slope of ``y`` against the predictor ``on``; null if ``on`` is constant."""
    return F.expr(f"""CASE WHEN min({on}) = max({on}) THEN NULL
                 WHEN min({y}) = max({y}) THEN 0D
                 ELSE regr_slope({y}, {on}) END""")


def squared_deviations(x: str) -> Column:
    """Compute the sum of squared deviations from the mean; exactly 0 for a constant column."""
    return F.expr(f"IF(min({x}) < max({x}), var_pop({x}) * count({x}), 0D)")


def sample_variance(x: str) -> Column:
    """Compute the sample variance; exactly 0 for a constant column and null for fewer than two values."""
    return F.try_divide(squared_deviations(x), F.expr(f"greatest(count({x}) - 1, 0)"))


def zero_if_negligible(expression: str, tolerance: float = 1e-12) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return F.expr(f"IF(abs({expression}) <= {tolerance}D, 0D, {expression})")


def round_for_ranking(expression: str) -> Column:
    """Build a rounded sort key so that floating-point summation order does not affect ranks."""
    return F.expr(f"rint({expression} * 1e{RANKING_DECIMALS})")
