"""Rounding, summing and percentile rules for published metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, percentile_approx

PERCENTILE_ACCURACY = 2000


def round_scaled(column: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding half up and scaling back.

    ``F.round(column, decimals)`` rounds the double's shortest decimal representation instead, so
    for a few fractions, such as 57/800, its last digit differs from the published metrics.
    """
    scale = 10**decimals
    return F.round(column * scale) / scale


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def is_within_one_cent(abs_diff: Column) -> Column:
    """Check whether the absolute decimal difference of two totals is strictly less than one cent."""
    return abs_diff < expr("0.01BD")


def approx_percentiles(column: str, percentiles: Sequence[int]) -> list[Column]:
    """Return percentile aggregates named ``p05``, ``p50`` and so on, from one mergeable sketch.

    Each is an observed value with a relative rank error of at most ``1 / PERCENTILE_ACCURACY``.
    """
    sketch = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return [
        sketch[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
