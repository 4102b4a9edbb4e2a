"""The time range covered by an extract and the measurement years it reports on."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardmetrics.rules import Rules


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would apply a time zone to the value."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """The distinct encounter start years and the latest encounter end time."""

    start_years: tuple[int, ...]
    end: datetime | None

    @classmethod
    def of(cls, encounters_df: DataFrame) -> "Period":
        """Compute the period in a single scan, collecting one row per calendar year."""
        yearly_df = encounters_df.groupBy(F.year("started_at")).agg(F.max("ended_at"))
        return cls.from_ends(dict(yearly_df.collect()))

    @classmethod
    def from_ends(cls, max_end_by_year: dict[int | None, datetime | None]) -> "Period":
        """Build a period from the latest encounter end time for each start year."""
        years = sorted(year for year in max_end_by_year if year is not None)
        return cls(
            tuple(years), max(filter(None, max_end_by_year.values()), default=None)
        )

    def measurement_years(self, rules: Rules) -> list[int]:
        """Return the years to report. The extract's final year is always excluded as incomplete."""
        if self.end is None:
            return []
        return [
            y
            for y in self.start_years
            if rules.first_measurement_year <= y < self.end.year
        ]

    def is_reported(self, rules: Rules) -> Column:
        """Return a predicate matching rows whose ``measurement_year`` is a reported year."""
        return col("measurement_year").isin(self.measurement_years(rules))
