"""As-of aggregates: for each row, aggregate the events with its key up to (or from) a timestamp.

This operator computes "the next admission", "visits in the last year" and "active prescriptions"
without a range join. The query rows (probes) and the events are unioned into one timeline per key,
and running aggregates are computed in a single sorted pass.

Regular keys need one shuffle and one window. For hot keys, events are pre-aggregated by timestamp
and the timeline is split into slices, so no single task processes an entire key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from wardmetrics.operators.frames import union_all
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.operators.running import Totals, running_totals
from wardmetrics.sources.scratch import checkpoint

TIMESTAMP_COLUMN = "_at"
_IS_PROBE = "_is_probe"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Timeline:
    """Defines how probe rows are matched to events in an as-of aggregation.

    ``hot`` applies to the first of the ``keys``. A probe matches events at or before its timestamp,
    or at or after it with ``look_ahead``; an aggregate over no events is null. As in a join, a null
    key or timestamp matches nothing. Probe rows must be distinct, and all are returned.
    """

    keys: Sequence[str]
    hot: HotKeys
    look_ahead: bool = False

    def totals(
        self, probes: DataFrame, probe_at: Column, events: DataFrame, totals: Totals
    ) -> DataFrame:
        """Add as-of aggregates over ``events`` to each probe row.

        ``events`` must contain the keys, ``TIMESTAMP_COLUMN`` and the columns to aggregate.
        """
        # Pack probe columns into a struct. Events far outnumber probes, and each would otherwise
        # need a null for every probe column.
        payload = [name for name in probes.columns if name not in self.keys]
        probe_rows = self._computed_once(probes).select(
            *self.keys,
            struct(*payload).alias(_CARRIED),
            probe_at.alias(TIMESTAMP_COLUMN),
            lit(True).alias(_IS_PROBE),
        )
        event_rows = events.selectExpr(
            *self.keys, TIMESTAMP_COLUMN, *totals, f"false AS {_IS_PROBE}"
        )
        timeline = union_all([probe_rows, event_rows.filter(self._is_placed())])
        unpacked = [
            f"{_CARRIED}.{name}" if name in payload else name for name in probes.columns
        ]
        return self._sweep(timeline, [*self.keys, _CARRIED], totals).selectExpr(
            *unpacked, *totals
        )

    def own_totals(
        self,
        df: DataFrame,
        probe_at: Column,
        event_at: Column,
        values: Mapping[str, Column],
        totals: Totals,
    ) -> DataFrame:
        """Add as-of aggregates, treating each row also as an event with ``values`` at ``event_at``.

        Unlike passing ``df`` to ``totals`` as both probes and events, this computes it only once.
        """
        is_probe = col(_IS_PROBE)
        payload = [name for name in df.columns if name not in self.keys]
        timeline = (
            self._computed_once(df)
            .withColumn(_IS_PROBE, explode(lit([True, False])))
            .select(
                *self.keys,
                is_probe,
                when(is_probe, probe_at).otherwise(event_at).alias(TIMESTAMP_COLUMN),
                *(expr(f"if({_IS_PROBE}, {name}, NULL) AS {name}") for name in payload),
                *(when(~is_probe, value).alias(name) for name, value in values.items()),
            )
        )
        return self._sweep(
            timeline.filter(is_probe | self._is_placed()), df.columns, totals
        )

    def _computed_once(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` if there are hot keys, so the two branches do not each compute it."""
        return checkpoint(df) if self.hot else df

    def _is_placed(self) -> Column:
        return expr(
            " AND ".join(
                f"`{name}` IS NOT NULL" for name in (*self.keys, TIMESTAMP_COLUMN)
            )
        )

    def _sweep(
        self, timeline: DataFrame, probe_columns: list[str], totals: Totals
    ) -> DataFrame:
        direction = desc_nulls_first if self.look_ahead else asc_nulls_first
        order = [direction(TIMESTAMP_COLUMN), col(_IS_PROBE)]
        running_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        window_exprs = {
            name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()
        }

        if not self.hot:
            result = timeline.withColumns(window_exprs)
        else:
            is_hot = self.hot.include(self.keys[0])
            merged = (
                timeline.filter(is_hot)
                .groupBy(*probe_columns, TIMESTAMP_COLUMN, _IS_PROBE)
                .agg(*(agg_fn(name).alias(name) for name, agg_fn in totals.items()))
            )
            # The hash is a tiebreaker that lets probes with the same timestamp span slices.
            hot_df = running_totals(
                merged, self.keys, [*order, xxhash64(*probe_columns)], totals
            )
            result = (
                timeline.filter(~is_hot).withColumns(window_exprs).unionByName(hot_df)
            )
        return result.filter(_IS_PROBE).selectExpr(*probe_columns, *totals)
