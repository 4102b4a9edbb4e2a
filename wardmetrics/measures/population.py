"""Eligible patient populations for the yearly measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, when

from wardmetrics.operators.frames import explode_named_values, with_pushdown_barrier
from wardmetrics.rules import DEFAULT_RULES, DIABETES, HYPERTENSION, Rules
from wardmetrics.staging.extract import Extract

PATIENT_YEAR = ["patient_id", "measurement_year"]

# Relative standard error of the distinct counts. A 5% error is over four standard deviations.
DISTINCT_COUNT_ERROR = 0.0125


def active_patients(extract: Extract) -> DataFrame:
    """Return the distinct patients per encounter start year. Null ids count as one patient."""
    encounters = extract.staged("encounters")
    years = encounters.selectExpr(
        "year(started_at) AS measurement_year", "patient_id"
    ).distinct()
    return with_pushdown_barrier(years).filter("measurement_year IS NOT NULL")


def _surviving_patient_years(extract: Extract, patients: DataFrame) -> DataFrame:
    """Return the active patient-years of ``patients`` alive at year end, with year-end age."""
    year = col("measurement_year")
    return (
        active_patients(extract)
        .join(patients, "patient_id")
        .filter(col("death_date").isNull() | (F.year("death_date") > year))
        .withColumn("age_end_of_year", (year - F.year("birth_date")).cast("long"))
    )


def patient_year_ages(extract: Extract) -> DataFrame:
    """Return the year-end age of each known, active patient who survived the year."""
    years = _surviving_patient_years(extract, extract.patients())
    return years.select("measurement_year", "patient_id", "age_end_of_year")


def condition_cohorts(
    extract: Extract, onsets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the diabetes and hypertension cohorts: diagnosed by year end and in the age band."""
    group = col("condition_group")
    age = col("age_end_of_year")
    diagnosed = onsets.filter(group.isin(DIABETES, HYPERTENSION))
    in_age_band = when(group == DIABETES, age.between(*rules.diabetes_ages)).otherwise(
        age.between(*rules.hypertension_ages)
    )
    return (
        _surviving_patient_years(
            extract, extract.patients().join(diagnosed, "patient_id")
        )
        .filter(in_age_band & (F.year("first_onset_date") <= col("measurement_year")))
        .select(group, "measurement_year", "patient_id")
    )


def approx_active_patients(extract: Extract) -> DataFrame:
    """Estimate active patient counts per year: overall, by organization and by payer.

    Only fixed-size HyperLogLog sketches are shuffled, never patient ids.
    """
    dimensions = {
        "all": lit(None).cast("string"),
        "organization": col("organization_id"),
        "payer": col("payer_id"),
    }
    return (
        extract.staged("encounters")
        .withColumn("measurement_year", F.year("started_at"))
        .filter("measurement_year IS NOT NULL AND patient_id IS NOT NULL")
        .select(
            *PATIENT_YEAR, explode_named_values(dimensions, "dimension", "member_id")
        )
        .groupBy("measurement_year", "dimension", "member_id")
        .agg(
            approx_count_distinct("patient_id", DISTINCT_COUNT_ERROR).alias(
                "active_patients"
            )
        )
    )
