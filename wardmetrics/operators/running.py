"""Running sums, minima and maxima over groups of any size.

A window function processes each group in one task, so groups are split into consecutive slices
instead. Each slice gets an offset row aggregating all preceding slices and can run independently.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, spark_partition_id

from wardmetrics.operators.frames import union_all
from wardmetrics.sources.scratch import checkpoint

# Maps column names to aggregates. Each must be able to merge its partial results: sum, min or max.
type Totals = Mapping[str, Callable[[str], Column]]

_SLICE = "_slice"


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], totals: Totals
) -> DataFrame:
    """Replace each ``totals`` column with its running aggregate per group, current row included.

    Range partitioning produces evenly sized slices. Rows that tie in ``order`` share a slice, so
    large ties should be pre-aggregated or given a tiebreaker. The checkpoint pins each row's slice,
    which keeps the result correct when tasks are retried.
    """
    range_partitioned = df.repartitionByRange(*keys, *order)
    sliced = checkpoint(range_partitioned.withColumn(_SLICE, spark_partition_id()))
    # Assign one slice per partition; hash partitioning would distribute them unevenly.
    with_offsets = _add_slice_offsets(sliced, keys, _SLICE, totals).repartitionById(
        max(sliced.rdd.getNumPartitions(), 1), _SLICE
    )
    return _accumulate_within_slices(with_offsets, [*keys, _SLICE], order, totals).drop(
        _SLICE
    )


def running_totals_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    slice_column: str,
    order: Sequence[Column],
    totals: Totals,
) -> DataFrame:
    """Compute ``running_totals`` using a ``slice_column`` that is non-decreasing in ``order``."""
    with_offsets = _add_slice_offsets(df, keys, slice_column, totals)
    return _accumulate_within_slices(with_offsets, [*keys, slice_column], order, totals)


def _add_slice_offsets(
    df: DataFrame, keys: Sequence[str], slice_column: str, totals: Totals
) -> DataFrame:
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(slice_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys, slice_column)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in totals.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_slices)
                for name, agg_fn in totals.items()
            }
        )
        .withColumn("_opening", lit(True))
    )
    return union_all([df, offsets])


def _accumulate_within_slices(
    df: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[Column],
    totals: Totals,
) -> DataFrame:
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(desc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
        )
        .filter(col("_opening").isNull())
        .drop("_opening")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    with_ones = df.withColumn("position", lit(1).cast("long"))
    return running_totals(with_ones, keys, order, {"position": F.sum})
