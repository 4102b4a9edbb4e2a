"""Build, check and publish the reference, staging, intermediate and mart layers."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardmetrics.concurrency import map_concurrently, run_concurrently
from wardmetrics.functions.parsing import TEXT
from wardmetrics.measures.yearly import all_contributions, summarize
from wardmetrics.operators.frames import literal_table, row_counts
from wardmetrics.plans.warehouse import (
    INTERMEDIATE,
    MARTS,
    RAW,
    REFERENCE,
    STAGING,
    JobFailedError,
    Layer,
    Warehouse,
)
from wardmetrics.quality.checks import (
    COLUMN_CHECKS,
    Check,
    checks_over,
    count_failures,
    not_null,
)
from wardmetrics.readmissions.history import chronic_onsets
from wardmetrics.readmissions.mart import assemble_mart
from wardmetrics.readmissions.stays import inpatient_stays
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.sources.code_lists import LIST_NAMES
from wardmetrics.sources.tables import TableFolder
from wardmetrics.staging.extract import Extract
from wardmetrics.staging.layouts import TABLE_SPECS

logger = logging.getLogger(__name__)

CHECKS_REPORT = "data_checks"


@dataclass(frozen=True)
class Table:
    """An output table of the build, with its direct and transitive upstream dependencies."""

    name: str
    layer: str
    upstream: frozenset[str]

    @classmethod
    def built_from(cls, name: str, layer: str, *inputs: "Table | str") -> "Table":
        """Define a table that depends on the given tables and staging views."""
        upstream: set[str] = set()
        for source in inputs:
            upstream |= (
                {source} if isinstance(source, str) else {source.name, *source.upstream}
            )
        return cls(name, layer, frozenset(upstream))


ONSETS = Table.built_from("chronic_onsets", INTERMEDIATE, "stage_conditions")
STAYS = Table.built_from(
    "inpatient_stays", INTERMEDIATE, "stage_encounters", "stage_procedures"
)
READMISSIONS = Table.built_from(
    "readmission_mart", MARTS, ONSETS, STAYS, "stage_patients", "stage_medications"
)
MEASURES = Table.built_from(
    "quality_measures", MARTS, READMISSIONS, "stage_observations"
)

# Tables within a step are independent of each other.
BUILD_STEPS = ((ONSETS, STAYS), (READMISSIONS,), (MEASURES,))
BUILT_TABLES = tuple(table for step in BUILD_STEPS for table in step)


def publish_code_lists(
    code_lists: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the three reference tables, keeping duplicates, and return them by list name."""

    def publish(name: str) -> DataFrame:
        return warehouse[REFERENCE].replace(
            name, code_lists.filter(col("list_name") == name)
        )

    return dict(zip(LIST_NAMES, map_concurrently(publish, LIST_NAMES)))


def raise_on_check_failures(failures: Mapping[Check, int]) -> None:
    """Raise ``JobFailedError`` if any check failed."""
    failed_checks = [f"{check} ({count})" for check, count in failures.items() if count]
    if failed_checks:
        raise JobFailedError(f"Failed data checks: {', '.join(failed_checks)}")


def check_marts(relations: Mapping[str, DataFrame], rules: Rules) -> None:
    """Run all checks that depend only on the given relations, and raise if any fail."""
    raise_on_check_failures(count_failures(checks_over(relations, rules), relations))


def _null_check_candidates(table: str, raw_df: DataFrame) -> dict[Check, DataFrame]:
    """Map each not-null check on a text column to the staged rows that could fail it.

    Filtering on the raw column lets Parquet statistics skip most of the data. Typed columns are
    excluded because their checks must still evaluate every unparseable value.
    """
    spec, candidates = TABLE_SPECS[table], {}
    columns_by_lowercase = {name.lower(): name for name in reversed(raw_df.columns)}
    for field in spec.fields:
        check = not_null(f"stage_{table}", field.name)
        if check in COLUMN_CHECKS and field.value_type is TEXT:
            raw_col = col(columns_by_lowercase[field.source])
            candidates[check] = spec.stage(
                raw_df.filter(raw_col.isNull() | (raw_col == ""))
            )
    return candidates


class Build:
    """A single warehouse build from raw tables and code lists.

    By default, failed checks only log warnings. In ``strict`` mode, a table is skipped if a check
    on its upstream relations has failed, and any existing version of it is left unchanged.
    """

    def __init__(
        self,
        raw: TableFolder,
        code_lists: DataFrame,
        warehouse: Warehouse,
        rules: Rules = DEFAULT_RULES,
        strict: bool = False,
    ) -> None:
        self._raw = raw
        self._code_lists = code_lists
        self._extract = Extract(raw, code_lists)
        self._warehouse = warehouse
        self._rules = rules
        self._strict = strict
        self._layers: dict[str, str] = {}
        self._published: dict[str, DataFrame] = {}
        self._suspects: dict[Check, DataFrame] = {}
        self.failures: dict[Check, int] = {}

    @property
    def passed(self) -> bool:
        """Whether all checks run so far have passed."""
        return not any(self.failures.values())

    def run(self) -> "Build":
        """Publish the layers in dependency order, validate them and write the check report."""
        view_tasks = (partial(self._publish_view, table) for table in TABLE_SPECS)
        run_concurrently(self._publish_code_lists, *view_tasks)
        for step in BUILD_STEPS:
            if self._strict:
                self._run_due_checks()
            if STAYS in step and not self._blocking(READMISSIONS):
                # The stays' hot-key scan on patient ID also computes the period the marts need.
                self._extract.prepare(hot_in=("encounters", "medications"))
            map_concurrently(self._publish_table, step)
        self._run_due_checks()
        self._warehouse.write_report(CHECKS_REPORT, self._report())
        return self

    def summary(self) -> DataFrame:
        """Return each relation's layer, kind, status, check counts and row count (from a scan)."""
        blocking_counts = {
            table.name: len(self._blocking(table)) for table in BUILT_TABLES
        }
        summary_rows = [
            (
                layer,
                name,
                "view" if layer == STAGING else "table",
                "built" if name in self._published else "skipped",
                sum(check.relation == name for check in self._failed()),
                blocking_counts.get(name, 0),
            )
            for name, layer in self._layers.items()
        ]
        summary_df = literal_table(
            self._warehouse.spark,
            summary_rows,
            "layer string, relation string, kind string, status string, "
            "failed_checks bigint, blocking_checks bigint",
        )
        return summary_df.join(
            row_counts(self._published, "relation"), "relation", "left"
        )

    def _publish_code_lists(self) -> None:
        for name, df in publish_code_lists(self._code_lists, self._warehouse).items():
            self._warehouse[REFERENCE].expose_table(name)
            self._layers[name], self._published[name] = REFERENCE, df

    def _publish_view(self, table: str) -> None:
        raw_layer = self._raw if isinstance(self._raw, Layer) else self._warehouse[RAW]
        source = f"raw_{table}"
        view_name = f"stage_{table}"
        raw_layer.expose_table(source, stored_in=self._raw)
        query = TABLE_SPECS[table].view_sql(
            raw_layer.catalog_name(source), self._raw[source].columns
        )
        self._layers[view_name] = STAGING
        self._published[view_name] = self._warehouse[STAGING].expose_view(
            view_name, query
        )
        self._suspects.update(_null_check_candidates(table, self._raw[source]))

    def _publish_table(self, table: Table) -> None:
        self._layers[table.name] = table.layer
        if self._strict and self._blocking(table):
            logger.error(
                "Skipped %s because data that it depends on failed checks", table.name
            )
            return
        layer = self._warehouse[table.layer]
        self._published[table.name] = layer.replace(table.name, self._compute(table))
        layer.expose_table(table.name)

    def _compute(self, table: Table) -> DataFrame:
        extract = self._extract
        rules = self._rules
        published = self._published
        if table is ONSETS:
            return chronic_onsets(extract)
        if table is STAYS:
            return inpatient_stays(extract, rules)
        if table is READMISSIONS:
            return assemble_mart(
                published[STAYS.name], published[ONSETS.name], extract, rules
            )
        contributions = all_contributions(
            extract, published[READMISSIONS.name], published[ONSETS.name], rules
        )
        return summarize(contributions, extract, rules)

    def _run_due_checks(self) -> None:
        pending = [
            c
            for c in checks_over(self._published, self._rules)
            if c not in self.failures
        ]
        for check, count in count_failures(
            pending, self._published, self._suspects
        ).items():
            self.failures[check] = count
            if count:
                logger.warning("Check %s has %d failures", check, count)

    def _failed(self) -> list[Check]:
        return [check for check, count in self.failures.items() if count]

    def _blocking(self, table: Table) -> list[Check]:
        return [check for check in self._failed() if table.upstream >= {*check.reads}]

    def _report(self) -> dict:
        checks = [
            {
                "check": c.name,
                "relation": c.relation,
                "column": c.column,
                "failures": count,
            }
            for c, count in self.failures.items()
        ]
        skipped = sorted(self._layers.keys() - self._published.keys())
        return {"passed": self.passed, "skipped": skipped, "checks": checks}
