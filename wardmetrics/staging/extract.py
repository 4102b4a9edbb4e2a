"""The staged tables of one extract, used as the input to every analysis."""

from collections.abc import Mapping, Sequence
from copy import copy
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, year

from wardmetrics.concurrency import run_concurrently
from wardmetrics.operators.hot_keys import HotKeys, hash_bucket, may_be_hot
from wardmetrics.sources.code_lists import CodeLists
from wardmetrics.sources.tables import TableFolder
from wardmetrics.staging.layouts import TABLE_SPECS
from wardmetrics.staging.period import Period, timestamp_ntz_literal


def _compute_period_and_hot_keys(encounters_df: DataFrame) -> tuple[Period, HotKeys]:
    """Compute the period and hot patient keys in one scan, grouping by year and by hash bucket."""
    stats = (
        encounters_df.withColumns(
            {"year": year("started_at"), "bucket": hash_bucket("patient_id")}
        )
        .groupingSets([["year"], ["bucket"]], "year", "bucket")
        .agg(F.max("ended_at").alias("end"), count("*").alias("rows"))
        .filter(isnull("bucket") | may_be_hot(col("rows")))
        .collect()
    )
    year_stats = [row for row in stats if row.bucket is None]
    candidate_buckets = [
        (row.bucket, row.rows) for row in stats if row.bucket is not None
    ]
    period = Period.from_ends({row.year: row.end for row in year_stats})
    return period, HotKeys.among(candidate_buckets, sum(row.rows for row in year_stats))


class Extract:
    """Typed access to raw tables named ``raw_patients``, ``raw_encounters`` and so on.

    Tables are opened lazily. The metadata used to build query plans (code lists, period, hot
    patient keys) is computed once and cached. Code lists default to the ``code_lists`` table
    stored alongside the raw tables.
    """

    def __init__(
        self,
        raw: TableFolder | Mapping[str, DataFrame],
        code_lists: DataFrame | None = None,
    ) -> None:
        self.raw = raw
        self._code_lists = code_lists
        self._replaced: dict[str, DataFrame] = {}
        self._period: Period | None = None
        self._hot: dict[str, HotKeys | None] = {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Extract":
        """Open an extract whose tables are stored as ``<folder>/<name>.parquet``."""
        return cls(TableFolder(spark, folder))

    def staged(self, table: str, **filters: Sequence[str]) -> DataFrame:
        """Return a staged table, duplicates included, optionally filtered on string columns."""
        if table not in self._replaced:
            return TABLE_SPECS[table].stage(self.raw[f"raw_{table}"], **filters)
        df = self._replaced[table]
        for name, values in filters.items():
            df = df.filter(col(name).isin(*values))
        return df

    def patients(self) -> DataFrame:
        """Return patients deduplicated by ID. Rows with the same ID are assumed identical."""
        return self.staged("patients").dropDuplicates(["patient_id"])

    def encounters(self, *classes: str) -> DataFrame:
        """Return encounters deduplicated by ID, optionally filtered to the given classes.

        Rows with the same ID are assumed identical.
        """
        filters = {"encounter_class": classes} if classes else {}
        return self.staged("encounters", **filters).dropDuplicates(["encounter_id"])

    @cached_property
    def code_lists(self) -> CodeLists:
        """The code lists for this extract."""
        return CodeLists(
            self.raw["code_lists"] if self._code_lists is None else self._code_lists
        )

    def listed(
        self, table: str, list_name: str, column: str = "snomed_code"
    ) -> DataFrame:
        """Return the table's rows that match a code list, once per matching ``category``."""
        codes = self.code_lists.short_list(list_name)
        df = (
            self.staged(table)
            if codes is None
            else self.staged(table, **{column: codes})
        )
        return self.code_lists.matching(df, column, list_name)

    @property
    def period(self) -> Period:
        """The time range covered by the extract's encounters."""
        if self._period is None:
            self._period = Period.of(self.staged("encounters"))
        return self._period

    @property
    def end(self) -> Column:
        """The extract's end timestamp, as a literal column."""
        return timestamp_ntz_literal(self.period.end)

    def hot_patients(self, table: str = "encounters") -> HotKeys:
        """Return a table's hot patient keys, such as the placeholder ID for unknown patients."""
        if self._hot.get(table) is None:
            self._hot[table] = HotKeys.find(self.staged(table), "patient_id")
        return self._hot[table]

    def prepare(self, *tables: str, hot_in: Sequence[str] = ("encounters",)) -> None:
        """Open the tables and cache metadata concurrently. This is only an optimization."""
        run_concurrently(
            lambda: self.code_lists,
            (
                self._look_over_encounters
                if "encounters" in hot_in
                else lambda: self.period
            ),
            *(
                partial(self.hot_patients, table)
                for table in hot_in
                if table != "encounters"
            ),
            *(partial(self.raw.__getitem__, f"raw_{table}") for table in tables),
        )

    def _look_over_encounters(self) -> None:
        if self._period is None and self._hot.get("encounters") is None:
            self._period, self._hot["encounters"] = _compute_period_and_hot_keys(
                self.staged("encounters")
            )

    def replacing(
        self,
        period: Period | None = None,
        hot_keys: HotKeys | None = None,
        **overrides: DataFrame,
    ) -> "Extract":
        """Return a copy with some staged tables overridden, for example by revised encounters.

        If the encounters cover only a subset of patients, pass the full extract's ``period``. Pass
        ``hot_keys`` if the hot patient keys of the new tables are already known.
        """
        new_extract = copy(self)
        new_extract._replaced = self._replaced | overrides
        new_extract._period = period
        new_extract._hot = self._hot | dict.fromkeys(overrides, hot_keys)
        return new_extract
