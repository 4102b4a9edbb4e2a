"""Stay and readmission queries on the extract in ``data_dir``, using the default rules."""

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.readmissions import (
    code_review,
    history,
    journeys,
    mart,
    reports,
    stays,
)
from wardmetrics.sources.code_lists import compare_with_defaults
from wardmetrics.staging.extract import Extract


def chronic_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest onset of each chronic condition group per patient."""
    return history.chronic_onsets(Extract.read(spark, data_dir))


def planned_procedure_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters that contain an always-planned procedure."""
    return stays.planned_procedure_encounters(Extract.read(spark, data_dir))


def inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inpatient stay with its length, flags and next unplanned admission."""
    return stays.inpatient_stays(Extract.read(spark, data_dir))


def index_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays eligible for the readmission measure."""
    return mart.index_stays(Extract.read(spark, data_dir))


def _at_every_admission(
    extract: Extract, hot_keys: HotKeys, changes: DataFrame
) -> DataFrame:
    admissions = stays.admissions(extract).select(
        "encounter_id", "patient_id", "admitted_at"
    )
    return history.with_history(admissions, hot_keys, changes).drop("admitted_at")


def prior_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent inpatient and emergency visits at each admission, including non-index stays."""
    extract = Extract.read(spark, data_dir)
    return _at_every_admission(
        extract, extract.hot_patients(), history.visit_changes(extract)
    )


def active_medication_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active prescriptions at each admission, including non-index stays."""
    extract = Extract.read(spark, data_dir)
    hot_keys = extract.hot_patients() | extract.hot_patients("medications")
    return _at_every_admission(extract, hot_keys, history.medication_changes(extract))


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the six chronic conditions as of each admission, including non-index stays."""
    extract = Extract.read(spark, data_dir)
    changes = history.condition_changes(history.chronic_onsets(extract))
    return _at_every_admission(extract, extract.hot_patients(), changes)


def readmission_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each readmitted index stay with its readmission, for case review."""
    return journeys.readmission_pairs(Extract.read(spark, data_dir))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last stay in each readmission chain, to identify repeatedly readmitted patients."""
    return journeys.readmission_chains(Extract.read(spark, data_dir))


def stay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent stays into episodes, to identify transfers."""
    return journeys.stay_episodes(Extract.read(spark, data_dir))


def readmission_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly readmission rates and costs by organization, provider and payer."""
    return reports.scorecards(Extract.read(spark, data_dir))


def readmission_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly readmission rate for windows of 7, 30, 60 and 90 days."""
    return reports.window_sweep(Extract.read(spark, data_dir))


def index_stay_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays that each rule excludes from the readmission measure."""
    return reports.index_stay_funnel(Extract.read(spark, data_dir))


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly percentiles of length of stay and cost."""
    return reports.stay_percentiles(Extract.read(spark, data_dir))


def code_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact on the readmission measure of removing each planned-stay category."""
    return code_review.category_impact(Extract.read(spark, data_dir))


def review_default_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default and site code lists in a readable form for clinical review."""
    return compare_with_defaults(Extract.read(spark, data_dir).raw["code_lists"])
