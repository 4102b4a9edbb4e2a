"""Readmission reports: scorecards, window sensitivity, exclusion funnel and stay percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
    year,
)

from wardmetrics.functions.numbers import approx_percentiles, sum_or_zero
from wardmetrics.operators.frames import explode_named_values, union_all
from wardmetrics.readmissions import mart
from wardmetrics.readmissions.stays import admissions, classified_stays, inpatient_stays
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.staging.extract import Extract

SCORECARD_DIMENSIONS = ("organization", "provider", "payer")
SWEEP_WINDOWS = (7, 30, 60, 90)


def scorecards(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute yearly readmission rate and cost by index stay organization, provider and payer."""
    id_cols = {dimension: f"{dimension}_id" for dimension in SCORECARD_DIMENSIONS}
    member_ids = {dimension: col(column) for dimension, column in id_cols.items()}
    totals = (
        mart.readmission_outcomes(extract, rules, *id_cols.values())
        .select("*", explode_named_values(member_ids, "dimension", "member_id"))
        .groupBy(
            "dimension", "member_id", year("discharged_at").alias("measurement_year")
        )
        .agg(
            count("*").alias("index_stays"),
            count_if(mart.READMITTED).alias("readmissions"),
            sum_or_zero("total_claim_cost").alias("total_claim_cost"),
        )
    )
    member_names = union_all(
        extract.raw[f"raw_{dimension}s"].select(
            lit(dimension).alias("dimension"),
            col("id").alias("member_id"),
            nullif("name", lit("")).alias("member_name"),
        )
        for dimension in SCORECARD_DIMENSIONS
    )
    return (
        totals.filter(extract.period.is_reported(rules))
        .join(member_names, ["dimension", "member_id"], "left")
        .select(
            "dimension",
            "member_id",
            "measurement_year",
            "member_name",
            "index_stays",
            "readmissions",
            (col("readmissions") / col("index_stays")).alias("rate"),
            "total_claim_cost",
        )
    )


def window_sweep(
    extract: Extract,
    rules: Rules = DEFAULT_RULES,
    windows: Sequence[int] = SWEEP_WINDOWS,
) -> DataFrame:
    """Compute the yearly readmission rate per window, reusing a single next-admission lookup."""
    extract.prepare("patients", "procedures")
    stays = inpatient_stays(extract, rules)
    window_outcomes = [
        struct(
            lit(window_days).alias("window_days"),
            mart.has_complete_follow_up(extract.end, window_days).alias("followed_up"),
            mart.is_readmitted(window_days).alias("readmitted"),
        )
        for window_days in sorted(set(windows))
    ]
    return (
        mart.live_discharges(stays, extract.patients(), extract.hot_patients())
        .select("discharge_year", inline(array(*window_outcomes)))
        .filter("followed_up")
        .groupBy("window_days", "discharge_year")
        .agg(
            count("*").alias("index_stays"),
            count_if("readmitted").alias("readmissions"),
        )
        .withColumn("rate", col("readmissions") / col("index_stays"))
    )


def index_stay_funnel(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count every inpatient stay under the first rule that excludes it, or as an index stay."""
    extract.prepare("patients", "procedures")
    patients = extract.patients().select(
        "patient_id", "death_date", lit(True).alias("is_known")
    )
    outcome = (
        when(col("is_planned"), "planned")
        .when(col("is_acute").isNull(), "missing_time")
        .when(~col("is_acute"), "not_acute")
        .when(col("is_known").isNull(), "unknown_patient")
        .when(~mart.is_discharged_alive(), "died")
        .when(
            ~mart.has_complete_follow_up(extract.end, rules.readmission_window_days),
            "short_follow_up",
        )
        .otherwise("index_stay")
    )
    return (
        extract.hot_patients()
        .join(
            classified_stays(extract, rules),
            patients,
            "patient_id",
            "left",
            "encounter_id",
        )
        .groupBy(mart.discharge_year(), outcome.alias("outcome"))
        .agg(count("*").alias("stays"), count_distinct("patient_id").alias("patients"))
    )


def stay_percentiles(extract: Extract) -> DataFrame:
    """Compute approximate p50, p90 and p99 of length of stay and cost per discharge year."""
    metrics = {name: col(name) for name in ("length_of_stay_days", "total_claim_cost")}
    return (
        admissions(extract)
        .select(mart.discharge_year(), explode_named_values(metrics, "metric", "value"))
        .filter("discharge_year IS NOT NULL AND value IS NOT NULL")
        .groupBy("discharge_year", "metric")
        .agg(count("*").alias("stays"), *approx_percentiles("value", (50, 90, 99)))
    )
