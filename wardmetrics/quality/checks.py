"""Define and run the warehouse's data quality checks."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack, when

from wardmetrics.functions.numbers import sum_or_zero
from wardmetrics.measures.yearly import MEASURE_IDS
from wardmetrics.operators.frames import union_all
from wardmetrics.quality import offenders
from wardmetrics.readmissions.mart import READMITTED
from wardmetrics.rules import ENCOUNTER_CLASSES, Rules


@dataclass(frozen=True)
class Check:
    """A data quality check on the first relation in ``reads``.

    ``find`` takes all relations in ``reads`` and returns the violations. Each returned row counts
    as one failure, unless a ``failures`` column gives the count.
    """

    name: str
    reads: tuple[str, ...]
    column: str | None
    find: Callable[..., DataFrame] = field(compare=False)

    @property
    def relation(self) -> str:
        """The name of the relation being checked."""
        return self.reads[0]

    def __str__(self) -> str:
        return f"{self.name} of {self.relation}" + (
            f".{self.column}" if self.column else ""
        )


def unique(relation: str, column: str) -> Check:
    """Create a uniqueness check that counts one failure per duplicated value."""
    return Check(
        "unique",
        (relation,),
        column,
        lambda df: offenders.find_duplicate_values(df, column),
    )


def not_null(relation: str, column: str) -> Check:
    """Create a not-null check that counts one failure per row with a null value."""
    return Check(
        "not_null", (relation,), column, lambda df: offenders.find_null_rows(df, column)
    )


def relationship(relation: str, column: str, parent: str) -> Check:
    """Create a referential integrity check that counts one failure per orphan row."""

    def find_violations(df: DataFrame, parent_df: DataFrame) -> DataFrame:
        orphans_df = offenders.find_orphan_values(df, column, parent_df)
        return orphans_df.withColumnRenamed("occurrences", "failures")

    return Check("relationship", (relation, parent), column, find_violations)


def accepted_values(relation: str, column: str, allowed_values: Sequence[str]) -> Check:
    """Create a check that counts one failure per distinct value not in ``allowed_values``."""

    def find_violations(df: DataFrame) -> DataFrame:
        return offenders.find_unexpected_values(df, column, allowed_values)

    return Check("accepted_values", (relation,), column, find_violations)


COLUMN_CHECKS = (
    unique("stage_patients", "patient_id"),
    not_null("stage_patients", "patient_id"),
    not_null("stage_patients", "birth_date"),
    unique("stage_encounters", "encounter_id"),
    not_null("stage_encounters", "encounter_id"),
    not_null("stage_encounters", "patient_id"),
    relationship("stage_encounters", "patient_id", "stage_patients"),
    accepted_values("stage_encounters", "encounter_class", ENCOUNTER_CLASSES),
    relationship("stage_conditions", "patient_id", "stage_patients"),
    not_null("stage_observations", "loinc_code"),
    unique("readmission_mart", "encounter_id"),
    not_null("readmission_mart", "encounter_id"),
    not_null("readmission_mart", READMITTED),
    not_null("quality_measures", "measure_id"),
    accepted_values("quality_measures", "measure_id", MEASURE_IDS),
)


def mart_rules(rules: Rules) -> tuple[Check, ...]:
    """Return the business rule checks that span multiple columns of a mart."""

    def find_window_violations(mart_df: DataFrame, stays_df: DataFrame) -> DataFrame:
        return offenders.find_invalid_readmissions(
            mart_df, stays_df, rules.readmission_window_days
        )

    return (
        Check(
            "measure_grain", ("quality_measures",), None, offenders.repeated_measures
        ),
        Check(
            "numerator_bound",
            ("quality_measures",),
            None,
            offenders.impossible_proportions,
        ),
        Check(
            "readmission_window",
            ("readmission_mart", "inpatient_stays"),
            None,
            find_window_violations,
        ),
    )


def checks_over(relations: Iterable[str], rules: Rules) -> list[Check]:
    """Return the column checks and mart rules that depend only on the given relations."""
    available = set(relations)
    return [
        c for c in (*COLUMN_CHECKS, *mart_rules(rules)) if available.issuperset(c.reads)
    ]


def run_checks(
    checks: Iterable[Check],
    relations: Mapping[str, DataFrame],
    suspects: Mapping[Check, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its ``failures`` count, all aggregated in a single stage.

    ``suspects`` optionally maps a check to the only rows that could fail it. That check then reads
    those candidate rows instead of the full relation.
    """
    violation_dfs, stack_args = [], []
    for index, check in enumerate(checks):
        df, *other_dfs = (relations[name] for name in check.reads)
        check_violations_df = check.find((suspects or {}).get(check, df), *other_dfs)
        failures_expr = (
            "failures"
            if "failures" in check_violations_df.columns
            else "1L AS failures"
        )
        violation_dfs.append(
            check_violations_df.selectExpr(f"{index} AS number", failures_expr)
        )
        stack_args += [
            lit(label).cast("string")
            for label in (check.name, check.relation, check.column)
        ]
        stack_args.append(sum_or_zero(when(col("number") == index, col("failures"))))
    columns = ("check_name", "relation", "column_name", "failures")
    results_df = union_all(violation_dfs).select(
        stack(lit(len(violation_dfs)), *stack_args).alias(*columns)
    )
    return results_df.withColumn("passed", col("failures") == 0)


def count_failures(
    checks: Sequence[Check],
    relations: Mapping[str, DataFrame],
    suspects: Mapping[Check, DataFrame] | None = None,
) -> dict[Check, int]:
    """Run the checks eagerly and return the failure count for each."""
    if not checks:
        return {}
    results = run_checks(checks, relations, suspects).collect()
    failures_by_key = {tuple(row[:3]): row.failures for row in results}
    return {
        check: failures_by_key[check.name, check.relation, check.column]
        for check in checks
    }
