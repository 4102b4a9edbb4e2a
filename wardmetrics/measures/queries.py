"""Quality measure queries over the extract in ``data_dir``, using the default rules."""

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.measures import export, population, readings, yearly
from wardmetrics.operators.frames import literal_table
from wardmetrics.readmissions.history import chronic_onsets
from wardmetrics.rules import DEFAULT_RULES, DIABETES, HYPERTENSION
from wardmetrics.sources.scratch import scratch_folder
from wardmetrics.staging.extract import Extract


def measurement_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar years for which measures are reported."""
    years = Extract.read(spark, data_dir).period.measurement_years(DEFAULT_RULES)
    return literal_table(spark, [(year,) for year in years], "measurement_year int")


def active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's patients with at least one encounter."""
    return population.active_patients(Extract.read(spark, data_dir))


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active patient counts per year: overall, by organization and by payer."""
    return population.approx_active_patients(Extract.read(spark, data_dir))


def patient_year_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-end age of each active patient who survived the year."""
    return population.patient_year_ages(Extract.read(spark, data_dir))


def condition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diabetes and hypertension denominator cohorts by patient and year."""
    extract = Extract.read(spark, data_dir)
    return population.condition_cohorts(extract, chronic_onsets(extract))


def latest_hba1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest numeric HbA1c result per patient and year."""
    return readings.latest_hba1c(Extract.read(spark, data_dir))


def paired_bp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair systolic and diastolic results by patient and timestamp."""
    return readings.paired_bp_readings(Extract.read(spark, data_dir))


def latest_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete blood pressure reading per patient and year."""
    return readings.latest_bp(Extract.read(spark, data_dir))


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of numeric results per test and unit."""
    return readings.reading_percentiles(Extract.read(spark, data_dir))


def measure_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly 30-day unplanned readmission rate."""
    return yearly.readmission_measure(Extract.read(spark, data_dir))


def measure_ed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly emergency visits per 1,000 active patients."""
    return yearly.ed_measure(Extract.read(spark, data_dir))


def measure_hba1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly poor (> 9) and good (< 8) HbA1c control rates for the diabetes cohort."""
    return yearly.control_measures(Extract.read(spark, data_dir), DIABETES)


def measure_bp_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly blood pressure control (< 140/90) rate for the hypertension cohort."""
    return yearly.control_measures(Extract.read(spark, data_dir), HYPERTENSION)


def measures_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratify all five measures by gender, race, ethnicity, state and county."""
    return yearly.measures_by_demographics(Extract.read(spark, data_dir))


def care_gap_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with poor HbA1c control or uncontrolled blood pressure, for outreach."""
    return yearly.care_gaps(Extract.read(spark, data_dir))


def export_measures_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the measures as one sorted CSV file in scratch storage, and read it back."""
    path = f"{scratch_folder(spark, 'measures')}/quality_measures.csv"
    export.write_measures_csv(
        yearly.quality_measures(Extract.read(spark, data_dir)), path
    )
    return export.read_measures_csv(spark, path)
