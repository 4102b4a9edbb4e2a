"""Inpatient stays: length of stay, planned and acute classification, and next admission."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from wardmetrics.functions.times import hour_boundaries_between, days, next_instant
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.operators.timeline import Timeline
from wardmetrics.rules import DEFAULT_RULES, INPATIENT, Rules
from wardmetrics.sources.code_lists import (
    PLANNED_ADMISSION,
    PLANNED_PROCEDURE,
    CodeLists,
)
from wardmetrics.staging.extract import Extract

NEXT_ADMISSION = "next_unplanned_admitted_at"

# The columns of a classified stay needed to identify readmissions.
TIMING_COLUMNS = (
    "encounter_id",
    "patient_id",
    "admitted_at",
    "discharged_at",
    "is_planned",
    "is_acute",
)


def is_unplanned_acute() -> Column:
    """Return whether a classified stay can be an index stay or a readmission."""
    return expr("is_acute AND NOT is_planned")


def within_window(admitted_at: Column, window_days: int) -> Column:
    """Return whether a later admission is in the post-discharge window. False if there is none."""
    return coalesce(admitted_at <= col("discharged_at") + days(window_days), lit(False))


def admissions(extract: Extract, *extra: str) -> DataFrame:
    """Return one row per inpatient encounter, with length of stay and any ``extra`` columns."""
    hours = hour_boundaries_between(col("started_at"), col("ended_at"))
    return extract.encounters(INPATIENT).select(
        "encounter_id",
        "patient_id",
        col("started_at").alias("admitted_at"),
        col("ended_at").alias("discharged_at"),
        "encounter_description",
        "total_claim_cost",
        (hours / 24).alias("length_of_stay_days"),
        *extra,
    )


def planned_procedure_encounters(extract: Extract) -> DataFrame:
    """Return the ids of encounters with an always-planned procedure, ignoring procedure time."""
    planned_procedures = extract.listed("procedures", PLANNED_PROCEDURE)
    return (
        planned_procedures.select("encounter_id")
        .filter(col("encounter_id").isNotNull())
        .distinct()
    )


def classify_stays(
    stays: DataFrame, planned_encounters: DataFrame, code_lists: CodeLists, rules: Rules
) -> DataFrame:
    """Add ``is_planned`` (never null) and ``is_acute`` (null when the length of stay is null)."""
    return (
        code_lists.tag(
            stays, "encounter_description", PLANNED_ADMISSION, "planned_types"
        )
        .join(
            planned_encounters.withColumn("by_procedure", lit(True)),
            "encounter_id",
            "left",
        )
        .selectExpr(
            *stays.columns,
            "planned_types IS NOT NULL OR by_procedure IS NOT NULL AS is_planned",
            f"length_of_stay_days <= {rules.acute_limit_days} AS is_acute",
        )
    )


def classified_stays(
    extract: Extract, rules: Rules = DEFAULT_RULES, *extra: str
) -> DataFrame:
    """Return the extract's ``admissions`` with the ``is_planned`` and ``is_acute`` flags."""
    planned_encounters = planned_procedure_encounters(extract)
    return classify_stays(
        admissions(extract, *extra), planned_encounters, extract.code_lists, rules
    )


def with_next_unplanned(
    stays: DataFrame, hot_keys: HotKeys, output_col: str, value: Column
) -> DataFrame:
    """Add the minimum ``value`` over the patient's unplanned acute stays admitted after discharge.

    Stays can overlap and the next one may be planned, so this uses an as-of lookup, not ``lead``.
    """
    return Timeline(["patient_id"], hot_keys, look_ahead=True).own_totals(
        stays,
        probe_at=next_instant(col("discharged_at")),
        event_at=when(is_unplanned_acute(), col("admitted_at")),
        values={output_col: value},
        totals={output_col: F.min},
    )


def with_next_admission(stays: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the timestamp of the patient's next unplanned acute admission, with no window limit."""
    return with_next_unplanned(stays, hot_keys, NEXT_ADMISSION, col("admitted_at"))


def inpatient_stays(
    extract: Extract, rules: Rules = DEFAULT_RULES, *extra: str
) -> DataFrame:
    """Return all classified inpatient stays with the patient's next unplanned acute admission."""
    return with_next_admission(
        classified_stays(extract, rules, *extra), extract.hot_patients()
    )
