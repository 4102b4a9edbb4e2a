"""Schemas of the staged tables and their mappings from raw columns.

Staging does not clean or deduplicate, so data quality checks see the data as delivered. Empty
strings become null. An unparseable date, timestamp or amount fails the job; only observation
results, which are often free text, become null instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wardmetrics.functions.parsing import (
    DATE,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    INTEGER,
    ValueType,
)


class MissingColumnError(ValueError):
    """Raised when a raw table is missing a column required for staging."""


def _resolve_raw_column(columns: Sequence[str], *candidates: str) -> str:
    """Return the first of ``candidates`` found in ``columns``, using the table's casing."""
    for name in candidates:
        for column in columns:
            if column.lower() == name:
                return column
    raise MissingColumnError(
        f"No column {' or '.join(candidates)} among {', '.join(columns)}"
    )


@dataclass(frozen=True)
class Field:
    """A staged column. ``older_sources`` are its raw names in earlier export versions."""

    name: str
    source: str
    value_type: ValueType = TEXT
    lenient: bool = False
    older_sources: tuple[str, ...] = ()

    @property
    def sources(self) -> tuple[str, ...]:
        """Raw column names in priority order. Resolved per table or file, never per row."""
        return (self.source, *self.older_sources)

    @property
    def can_fail(self) -> bool:
        """Whether an unparseable value in this column can fail staging."""
        return self.value_type is not TEXT and not self.lenient

    def sql(self, columns: Sequence[str]) -> str:
        """Build the SQL expression that parses this field from the given raw columns."""
        parse = self.value_type.or_fail if self.can_fail else self.value_type.or_null
        return f"{parse(_resolve_raw_column(columns, *self.sources))} AS {self.name}"

    def is_unreadable(self) -> Column:
        """Flag non-empty raw values that cannot be parsed as this type. Never null."""
        parse_expr = self.value_type.or_null(self.source)
        return expr(f"coalesce(`{self.source}`, '') <> '' AND {parse_expr} IS NULL")


@dataclass(frozen=True)
class TableSpec:
    """A staged table definition. ``only`` is an optional (raw column, value) equality filter."""

    table: str
    fields: tuple[Field, ...]
    only: tuple[str, str] | None = None

    @property
    def raw_schema(self) -> str:
        """DDL for the raw columns that staging reads, for sources that need an explicit schema."""
        names = [field.source for field in self.fields] + (
            [self.only[0]] if self.only else []
        )
        return ", ".join(f"`{name}` string" for name in names)

    def stage(
        self, raw_df: DataFrame, *extra_exprs: str, **filters: Sequence[str]
    ) -> DataFrame:
        """Convert a raw table or stream to the staged schema, plus ``extra_exprs`` on raw columns.

        ``filters`` maps staged string columns to the values to keep. Each filter is applied to
        the raw column to enable Parquet predicate pushdown.
        """
        columns = raw_df.columns
        df = raw_df.filter(self._condition(columns))
        for name, values in filters.items():
            df = df.filter(
                col(_resolve_raw_column(columns, *self.field(name).sources)).isin(
                    *values
                )
            )
        return df.selectExpr(*self.projection(columns), *extra_exprs)

    def view_sql(self, raw_relation: str, columns: Sequence[str]) -> str:
        """Build the query for a staging view over a raw relation with the given columns."""
        projection = ", ".join(self.projection(columns))
        return (
            f"SELECT {projection} FROM {raw_relation} WHERE {self._condition(columns)}"
        )

    def field(self, name: str) -> Field:
        """Look up a field by its staged column name."""
        return {field.name: field for field in self.fields}[name]

    def projection(self, columns: Sequence[str]) -> list[str]:
        """Build the SQL expressions that convert the given raw columns to the staged schema."""
        return [field.sql(columns) for field in self.fields]

    def _condition(self, columns: Sequence[str]) -> str:
        if self.only is None:
            return "true"
        source, value = self.only
        return f"`{_resolve_raw_column(columns, source)}` = '{value}'"


PATIENTS = TableSpec(
    "patients",
    (
        Field("patient_id", "id"),
        Field("birth_date", "birthdate", DATE),
        Field("death_date", "deathdate", DATE),
        Field("gender", "gender"),
        Field("race", "race"),
        Field("ethnicity", "ethnicity"),
        Field("state", "state"),
        Field("county", "county"),
    ),
)

ENCOUNTERS = TableSpec(
    "encounters",
    (
        Field("encounter_id", "id"),
        Field("patient_id", "patient"),
        Field("organization_id", "organization"),
        Field("provider_id", "provider"),
        Field("payer_id", "payer"),
        Field("encounter_class", "encounterclass"),
        Field("started_at", "start", TIMESTAMP),
        Field("ended_at", "stop", TIMESTAMP),
        Field("encounter_code", "code"),
        Field("encounter_description", "description"),
        Field("total_claim_cost", "total_claim_cost", DOUBLE),
        Field("payer_coverage", "payer_coverage", DOUBLE),
        Field("reason_code", "reasoncode"),
        Field("reason_description", "reasondescription"),
    ),
)

CONDITIONS = TableSpec(
    "conditions",
    (
        Field("patient_id", "patient"),
        Field("encounter_id", "encounter"),
        Field("snomed_code", "code"),
        Field("condition_description", "description"),
        Field("onset_date", "start", DATE),
        Field("resolved_date", "stop", DATE),
    ),
)

OBSERVATIONS = TableSpec(
    "observations",
    (
        Field("patient_id", "patient"),
        Field("encounter_id", "encounter"),
        Field("observed_at", "date", TIMESTAMP),
        Field("loinc_code", "code"),
        Field("observation_description", "description"),
        Field("value_numeric", "value", DOUBLE, lenient=True),
        Field("units", "units"),
    ),
    only=("type", "numeric"),
)

MEDICATIONS = TableSpec(
    "medications",
    (
        Field("patient_id", "patient"),
        Field("encounter_id", "encounter"),
        Field("rxnorm_code", "code"),
        Field("medication_description", "description"),
        Field("started_at", "start", TIMESTAMP),
        Field("stopped_at", "stop", TIMESTAMP),
        Field("dispenses", "dispenses", INTEGER),
        Field("total_cost", "totalcost", DOUBLE),
    ),
)

PROCEDURES = TableSpec(
    "procedures",
    (
        Field("patient_id", "patient"),
        Field("encounter_id", "encounter"),
        Field("performed_at", "start", TIMESTAMP, older_sources=("date",)),
        Field("snomed_code", "code"),
        Field("procedure_description", "description"),
    ),
)

TABLE_SPECS = {
    spec.table: spec
    for spec in (
        PATIENTS,
        ENCOUNTERS,
        CONDITIONS,
        OBSERVATIONS,
        MEDICATIONS,
        PROCEDURES,
    )
}
