"""Staging queries for the extract in ``data_dir``. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.staging.extract import Extract


def stage_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with demographics and parsed birth and death dates."""
    return Extract.read(spark, data_dir).staged("patients")


def stage_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with parsed timestamps and amounts."""
    return Extract.read(spark, data_dir).staged("encounters")


def stage_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses with parsed onset and resolution dates."""
    return Extract.read(spark, data_dir).staged("conditions")


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric observations. Rows with an unparseable result are kept with a null value."""
    return Extract.read(spark, data_dir).staged("observations")


def stage_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriptions with parsed timestamps, dispense counts and costs."""
    return Extract.read(spark, data_dir).staged("medications")


def stage_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedures with timestamps from ``start``, or ``date`` in the legacy export schema."""
    return Extract.read(spark, data_dir).staged("procedures")
