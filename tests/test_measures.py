"""Tests for yearly measure edge cases, the CSV export and approximate aggregations."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_extract,
    patient,
    result,
    run_sql,
    make_visit,
)
from wardmetrics.definitions import load_definition
from wardmetrics.functions.numbers import round_scaled
from wardmetrics.measures import export, queries, yearly
from wardmetrics.measures.population import condition_cohorts
from wardmetrics.operators.frames import literal_table
from wardmetrics.readmissions.history import chronic_onsets
from wardmetrics.readmissions.queries import approx_stay_percentiles
from wardmetrics.rules import DEFAULT_RULES, DIASTOLIC, HBA1C, SYSTOLIC

SPRING = "2020-04-01T09:00:00Z"
AUTUMN = "2020-10-01T09:00:00Z"


def make_cohort_extract(spark, patients, condition_codes, observations=()):
    """Build an extract where each patient has the conditions and one visit in the only full year."""
    return make_extract(
        spark,
        patients=patients,
        encounters=[make_visit(p["id"], p["id"], SPRING) for p in patients]
        + [make_visit("last", None, "2021-12-31T23:59:59Z")],
        conditions=[
            {"patient": p["id"], "code": code, "start": "2020-12-31"}
            for p in patients
            for code in condition_codes
        ],
        observations=observations,
    )


def collect_measure_counts(extract):
    return collect_by_key(
        yearly.quality_measures(extract), "measure_id", "numerator", "denominator"
    )


def test_measurement_years_exclude_gaps_early_history_and_final_year(spark):
    visits = [
        make_visit(str(year), "p", f"{year}-12-31T23:59:59Z")
        for year in (2014, 2015, 2017, 2018)
    ]
    period = make_extract(
        spark, encounters=[*visits, make_visit("undated", "p", None)]
    ).period
    assert period.measurement_years(DEFAULT_RULES) == [2015, 2017]
    assert make_extract(spark).period.measurement_years(DEFAULT_RULES) == []


def test_cohorts_require_eligible_age_and_survival_through_year_end(spark):
    patients = [
        patient(str(age), f"{2020 - age}-12-31") for age in (17, 18, 75, 76, 85, 86)
    ]
    patients += [patient("died", deathdate="2020-12-31"), patient("ageless", born=None)]
    extract = make_cohort_extract(spark, patients, ["dm", "htn"])
    cohorts_df = condition_cohorts(extract, chronic_onsets(extract)).drop(
        "measurement_year"
    )
    assert_same_rows(
        cohorts_df.collect(),
        [("diabetes", age) for age in ("18", "75")]
        + [("hypertension", age) for age in ("18", "75", "76", "85")],
    )


def test_hba1c_measures_use_latest_numeric_result(spark):
    readings = {
        "controlled": [(SPRING, "12"), (AUTUMN, "7.9")],
        "then unreadable": [(SPRING, "7.0"), (AUTUMN, "n/a")],
        "at eight": [(SPRING, "8.0")],
        "at nine": [(SPRING, "9.0")],
        "poor": [(SPRING, "9.1")],
        "tied": [(SPRING, "7.0"), (SPRING, "9.5")],
        "last year only": [("2019-12-31T23:59:59Z", "6.0")],
    }
    observations = [
        result(patient_id, ts, HBA1C, value)
        for patient_id, rows in readings.items()
        for ts, value in rows
    ]
    extract = make_cohort_extract(
        spark, [patient(patient_id) for patient_id in readings], ["dm"], observations
    )
    assert collect_measure_counts(extract) == {
        yearly.HBA1C_CONTROL: (2, 7),
        yearly.HBA1C_POOR_CONTROL: (3, 7),
        yearly.ED_UTILIZATION: (0, 7),
    }
    assert collect_by_key(yearly.care_gaps(extract), "patient_id", "gap", "a1c") == {
        "poor": ("out_of_range", 9.1),
        "tied": ("out_of_range", 9.5),
        "last year only": ("no_reading", None),
    }


def test_bp_control_uses_latest_complete_reading(spark):
    readings = {
        "controlled": [(SPRING, "139", "89")],
        "then a lone half": [(SPRING, "120", "80"), (AUTUMN, "170", None)],
        "systolic at limit": [(SPRING, "120", "80"), (AUTUMN, "140", "89")],
        "diastolic at limit": [(SPRING, "139", "90")],
        "halves apart": [(SPRING, "120", None), (AUTUMN, None, "80")],
    }
    observations = [
        result(patient_id, ts, code, value)
        for patient_id, rows in readings.items()
        for ts, *values in rows
        for code, value in zip((SYSTOLIC, DIASTOLIC), values)
    ]
    extract = make_cohort_extract(
        spark, [patient(patient_id) for patient_id in readings], ["htn"], observations
    )
    assert collect_measure_counts(extract)[yearly.BP_CONTROL] == (2, 5)


def test_rates_are_rounded_as_scaled_doubles(spark):
    rounded_cols = [round_scaled(lit(value), 4) for value in (57 / 800, 1 / 32, 2 / 3)]
    assert spark.range(1).select(rounded_cols).first() == (0.0712, 0.0313, 0.6667)


def test_export_writes_single_sorted_csv_and_overwrites_existing_file(spark, tmp_path):
    header = "measure_id,measurement_year,numerator,denominator,rate,rate_unit\n"
    rows = [
        ("b", 2016, 1, 10_000, 0.0001, "proportion"),
        ("b", 2015, 0, 3, 0.0, "proportion"),
        ("a", 2020, 12_345, 1, 12_345_000.0, "per_1000"),
    ]
    measures_df = literal_table(spark, rows, export.SCHEMA)
    path = tmp_path / "measures.csv"
    export.write_measures_csv(measures_df, str(path))
    assert path.read_text() == header + (
        "a,2020,12345,1,12345000.0,per_1000\n"
        "b,2015,0,3,0.0,proportion\n"
        "b,2016,1,10000,0.0001,proportion\n"
    )
    export.write_measures_csv(measures_df.filter("numerator < 0"), str(path))
    assert path.read_text() == header


def assert_close_in_rank(values, estimates, quantiles):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert np.mean(np.array(values) <= estimate) >= quantile - 0.005
        assert np.mean(np.array(values) < estimate) <= quantile + 0.005


def test_approx_reading_percentiles_are_within_rank_tolerance(spark, large_dir):
    sql = f"""
        SELECT loinc_code, units, list(value_numeric) FROM ({load_definition("stage_observations")})
        WHERE value_numeric IS NOT NULL GROUP BY ALL"""
    values_by_group = {row[:2]: row[2] for row in run_sql(sql, large_dir).fetchall()}
    for code, units, *stats in queries.approx_reading_percentiles(
        spark, large_dir
    ).collect():
        values = values_by_group.pop((code, units))
        assert stats[:3] == [len(values), min(values), max(values)]
        assert_close_in_rank(values, stats[3:], (0.05, 0.5, 0.95))
    assert not values_by_group


def test_approx_stay_percentiles_are_within_rank_tolerance(spark, large_dir):
    sql = f"""
        SELECT year(discharged_at), metric, list(value)
        FROM (SELECT *, clock_hours / 24 AS length_of_stay_days FROM ({load_definition("admissions")}))
        UNPIVOT (value FOR metric IN (length_of_stay_days, total_claim_cost))
        WHERE discharged_at IS NOT NULL GROUP BY ALL"""
    values_by_group = {row[:2]: row[2] for row in run_sql(sql, large_dir).fetchall()}
    for year, metric, stay_count, *estimates in approx_stay_percentiles(
        spark, large_dir
    ).collect():
        values = values_by_group.pop((year, metric))
        assert stay_count == len(values)
        assert_close_in_rank(values, estimates, (0.5, 0.9, 0.99))
    assert not values_by_group


def test_approx_active_patients_are_within_five_percent(spark, large_dir):
    sql = f"""
        SELECT year(started_at), dimension, member, count(DISTINCT patient_id)
        FROM (SELECT *, unnest(['all', 'organization', 'payer']) AS dimension,
                     unnest([NULL, organization_id, payer_id]) AS member
              FROM ({load_definition("stage_encounters")}))
        WHERE started_at IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in run_sql(sql, large_dir).fetchall()}
    approx_counts = {
        row[:3]: row[3]
        for row in queries.approx_active_patients(spark, large_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=3)
