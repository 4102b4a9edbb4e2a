"""Arithmetic on timezone-naive timestamps. A day is 24 hours regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, hour

SECONDS_PER_DAY = 86_400


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` days."""
    return expr(f"INTERVAL {num_days:d} DAYS")


def next_instant(timestamp: Column) -> Column:
    """Return the next representable timestamp, to convert an exclusive bound to an inclusive one."""
    return timestamp + expr("INTERVAL 1 MICROSECOND")


def hour_boundaries_between(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed: 10:59 to 11:01 is 1, and 10:01 to 10:59 is 0."""
    return datediff(end, start) * 24 + hour(end) - hour(start)


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time, truncated to whole seconds, as a fractional number of days."""
    return (end - start).cast("long") / SECONDS_PER_DAY
