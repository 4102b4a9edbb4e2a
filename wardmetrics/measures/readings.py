"""HbA1c and blood pressure readings used to evaluate each patient-year.

The latest reading is selected with a max over a (timestamp, values) struct rather than a ranking
window. This allows partial aggregation before the shuffle and breaks timestamp ties by value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, when

from wardmetrics.functions.numbers import approx_percentiles
from wardmetrics.measures.population import PATIENT_YEAR
from wardmetrics.operators.frames import with_pushdown_barrier
from wardmetrics.rules import DIABETES, DIASTOLIC, HBA1C, HYPERTENSION, SYSTOLIC
from wardmetrics.staging.extract import Extract

# The value columns that make up each cohort's reading, mapped to their LOINC codes.
READING_VALUES = {
    DIABETES: {"a1c": HBA1C},
    HYPERTENSION: {"systolic": SYSTOLIC, "diastolic": DIASTOLIC},
}


def _max_values_by_timestamp(extract: Extract, *groups: str) -> DataFrame:
    """Return the max of each cohort reading value per patient and timestamp, or null if missing."""
    codes = {
        name: code for group in groups for name, code in READING_VALUES[group].items()
    }
    max_exprs = [
        expr(f"max(if(loinc_code = '{code}', value_numeric, NULL)) AS {name}")
        for name, code in codes.items()
    ]
    observations = extract.staged("observations", loinc_code=tuple(codes.values()))
    readings = observations.groupBy("patient_id", "observed_at").agg(*max_exprs)
    return with_pushdown_barrier(readings).filter(
        "patient_id IS NOT NULL AND observed_at IS NOT NULL"
    )


def _latest_per_year(readings: DataFrame, *groups: str) -> DataFrame:
    """Return the latest complete reading per patient and year, as one struct column per cohort."""
    latest_exprs = []
    for group in groups:
        columns = ["observed_at", *READING_VALUES[group]]
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        latest_exprs.append(
            F.max(when(expr(is_complete), struct(*columns))).alias(group)
        )
    year = F.year("observed_at").alias("measurement_year")
    return readings.groupBy("patient_id", year).agg(*latest_exprs)


def _latest_cohort_readings(readings: DataFrame, group: str) -> DataFrame:
    complete = readings.dropna(
        subset=["patient_id", "observed_at", *READING_VALUES[group]]
    )
    return _latest_per_year(complete, group).select(*PATIENT_YEAR, f"{group}.*")


def latest_readings(extract: Extract, *groups: str) -> DataFrame:
    """Return the latest readings for several cohorts in one scan, as a struct column per cohort."""
    return _latest_per_year(_max_values_by_timestamp(extract, *groups), *groups)


def latest_hba1c(extract: Extract) -> DataFrame:
    """Return the latest numeric HbA1c per patient and year, breaking ties by highest value."""
    observations = extract.staged("observations", loinc_code=(HBA1C,))
    return _latest_cohort_readings(
        observations.withColumnRenamed("value_numeric", "a1c"), DIABETES
    )


def paired_bp_readings(extract: Extract) -> DataFrame:
    """Return the max systolic and diastolic value per patient and timestamp. Either may be null."""
    return _max_values_by_timestamp(extract, HYPERTENSION)


def latest_complete_pair(pairs: DataFrame) -> DataFrame:
    """Return the latest reading with both systolic and diastolic values per patient and year."""
    return _latest_cohort_readings(pairs, HYPERTENSION)


def latest_bp(extract: Extract) -> DataFrame:
    """Return the latest complete blood pressure reading per patient and year, controlled or not."""
    return latest_complete_pair(paired_bp_readings(extract))


def reading_percentiles(extract: Extract) -> DataFrame:
    """Profile results per test and unit to expose unit mismatches, as the measures ignore units."""
    return (
        extract.staged("observations")
        .groupBy("loinc_code", "units")
        .agg(
            count("value_numeric").alias("readings"),
            F.min("value_numeric").alias("min_value"),
            F.max("value_numeric").alias("max_value"),
            *approx_percentiles("value_numeric", (5, 50, 95)),
        )
        .filter("readings > 0")
    )
