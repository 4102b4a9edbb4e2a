"""The readmission mart: index stays, patient history at admission and readmission outcomes.

An index stay is an unplanned acute stay of a known patient discharged alive, early enough for the
extract to cover the whole readmission window. A readmission may itself be an index stay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, year

from wardmetrics.functions.times import days
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.readmissions import history
from wardmetrics.readmissions.stays import (
    NEXT_ADMISSION,
    classified_stays,
    inpatient_stays,
    is_unplanned_acute,
    within_window,
)
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.staging.extract import Extract

INDEX_COLUMNS = (
    "encounter_id",
    "patient_id",
    "admitted_at",
    "discharged_at",
    "discharge_year",
    "encounter_description",
    "gender",
    "age_at_admit",
    "length_of_stay_days",
    "total_claim_cost",
)
READMITTED = "readmitted_30d"
MART_COLUMNS = (
    *INDEX_COLUMNS,
    *history.VISIT_COUNTS,
    history.MEDICATION_COUNT,
    *history.CONDITION_FLAGS,
    READMITTED,
)


def discharge_year() -> Column:
    """Return the discharge year, which is the stay's reporting year."""
    return year("discharged_at").cast("long").alias("discharge_year")


def is_discharged_alive() -> Column:
    """Return whether the patient survived past the discharge date."""
    return expr("death_date IS NULL OR death_date > date(discharged_at)")


def has_complete_follow_up(extract_end: Column, window_days: int) -> Column:
    """Return whether the extract covers the whole window after discharge."""
    return col("discharged_at") + days(window_days) <= extract_end


def follow_up_differs(old_end: Column, new_end: Column, window_days: int) -> Column:
    """Return whether follow-up completeness differs between the old and new extract end."""
    return ~has_complete_follow_up(old_end, window_days).eqNullSafe(
        has_complete_follow_up(new_end, window_days)
    )


def is_readmitted(window_days: int) -> Column:
    """Return whether the next unplanned acute admission falls inside the window. Never null."""
    return within_window(col(NEXT_ADMISSION), window_days)


def live_discharges(
    stays: DataFrame, patients: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return classified stays that meet all index criteria except follow-up, with demographics.

    Age is the admission year minus the birth year; month and day are ignored.
    """
    age = year("admitted_at") - year("birth_date")
    return (
        hot_keys.join(
            stays.filter(is_unplanned_acute()),
            patients,
            "patient_id",
            "inner",
            "encounter_id",
        )
        .filter(is_discharged_alive())
        .select(
            *stays.columns,
            discharge_year(),
            "gender",
            age.cast("long").alias("age_at_admit")
        )
    )


def filter_index_stays(stays: DataFrame, extract: Extract, rules: Rules) -> DataFrame:
    """Filter the extract's classified stays to index stays."""
    discharges = live_discharges(stays, extract.patients(), extract.hot_patients())
    return discharges.filter(
        has_complete_follow_up(extract.end, rules.readmission_window_days)
    )


def label_index_stays(stays: DataFrame, extract: Extract, rules: Rules) -> DataFrame:
    """Filter the extract's ``inpatient_stays`` to index stays and add the readmission flag."""
    readmitted = is_readmitted(rules.readmission_window_days)
    return filter_index_stays(stays, extract, rules).withColumn(READMITTED, readmitted)


def index_stays(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the stays eligible for the readmission measure, with demographics at admission."""
    extract.prepare("patients", "procedures")
    return filter_index_stays(classified_stays(extract, rules), extract, rules).select(
        *INDEX_COLUMNS
    )


def readmission_outcomes(
    extract: Extract, rules: Rules = DEFAULT_RULES, *extra: str
) -> DataFrame:
    """Return labelled index stays with any ``extra`` encounter columns, without patient history."""
    extract.prepare("patients", "procedures")
    return label_index_stays(inpatient_stays(extract, rules, *extra), extract, rules)


def with_full_history(
    stays: DataFrame, onsets: DataFrame, extract: Extract, rules: Rules
) -> DataFrame:
    """Add the visit counts, the medication count and the condition flags."""
    return history.with_history(
        stays,
        extract.hot_patients() | extract.hot_patients("medications"),
        history.visit_changes(extract, rules),
        history.medication_changes(extract),
        history.condition_changes(onsets),
    )


def assemble_mart(
    stays: DataFrame, onsets: DataFrame, extract: Extract, rules: Rules, *extra: str
) -> DataFrame:
    """Build the mart from the intermediate tables ``inpatient_stays`` and ``chronic_onsets``."""
    labelled_stays = label_index_stays(stays, extract, rules).select(
        *INDEX_COLUMNS, READMITTED, *extra
    )
    return with_full_history(labelled_stays, onsets, extract, rules).select(
        *MART_COLUMNS, *extra
    )


def readmission_mart(
    extract: Extract, rules: Rules = DEFAULT_RULES, *extra: str
) -> DataFrame:
    """Return one row per index stay across all years, appending any ``extra`` encounter columns."""
    extract.prepare(
        "patients", "procedures", "conditions", hot_in=("encounters", "medications")
    )
    stays = inpatient_stays(extract, rules, *extra)
    return assemble_mart(stays, history.chronic_onsets(extract), extract, rules, *extra)


def recent_discharges(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return mart rows, without the readmission flag, for stays with incomplete follow-up."""
    stays = classified_stays(extract, rules)
    recent_stays = (
        live_discharges(stays, extract.patients(), extract.hot_patients())
        .filter(~has_complete_follow_up(extract.end, rules.readmission_window_days))
        .select(*INDEX_COLUMNS)
    )
    return with_full_history(
        recent_stays, history.chronic_onsets(extract), extract, rules
    )
