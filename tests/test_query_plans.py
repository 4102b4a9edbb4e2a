"""Tests for physical plan properties that affect scalability."""

import re
from unittest.mock import Mock

import pytest

from tests.support import setting
from wardmetrics import Extract
from wardmetrics.deliveries.queries import inspect_extract_files
from wardmetrics.measures.yearly import measures_by_demographics, quality_measures
from wardmetrics.operators.running import with_row_number
from wardmetrics.quality import queries as quality
from wardmetrics.readmissions.journeys import readmission_pairs, stay_episodes
from wardmetrics.readmissions.mart import readmission_mart


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that captures a physical plan, with auto-broadcast off to mimic large tables."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield explain


def find_table_scans(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.mark.parametrize(
    "analysis",
    [
        readmission_mart,
        quality_measures,
        measures_by_demographics,
        readmission_pairs,
        stay_episodes,
    ],
)
def test_plan_has_no_broadcast_cartesian_product_python_udf_or_single_partition(
    spark, tiny_dir, plan_of, analysis
):
    plan = plan_of(analysis(Extract.read(spark, tiny_dir)))
    assert not re.findall(
        "Broadcast|CartesianProduct|Python|Pandas|SinglePartition", plan
    )


def test_measures_scan_observations_once_with_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of
):
    plan = plan_of(quality_measures(Extract.read(spark, tiny_dir)))
    (scan,) = find_table_scans(plan, "raw_observations")
    assert (
        "In(code, [4548-4,8462-4,8480-6])" in scan and "EqualTo(type,numeric)" in scan
    )
    assert "description" not in scan
    # One scan each for stays and emergency visits, plus one shared by both uses of active patients.
    assert len(find_table_scans(plan, "raw_encounters")) == 3


def test_mart_pushes_down_encounter_class_filter(spark, tiny_dir, plan_of):
    scans = find_table_scans(
        plan_of(readmission_mart(Extract.read(spark, tiny_dir))), "raw_encounters"
    )
    assert len(scans) == 2
    for scan in scans:
        assert re.search(r"PushedFilters: .*\(encounterclass,", scan)
        assert "reasondescription" not in scan


@pytest.mark.parametrize("table", ["raw_conditions", "raw_procedures"])
def test_mart_pushes_down_code_list_filter(spark, tiny_dir, plan_of, table):
    (scan,) = find_table_scans(
        plan_of(readmission_mart(Extract.read(spark, tiny_dir))), table
    )
    assert re.search(r"PushedFilters: .*In\(code,", scan)


def test_prepare_computes_period_and_hot_patients_in_one_scan(
    spark, tiny_dir, skewed, monkeypatch
):
    baseline = Extract.read(spark, tiny_dir)
    prepared = Extract.read(spark, tiny_dir)
    monkeypatch.setattr(prepared, "staged", Mock(wraps=prepared.staged))
    prepared.prepare()
    assert prepared.hot_patients()
    assert (prepared.period, prepared.hot_patients()) == (
        baseline.period,
        baseline.hot_patients(),
    )
    prepared.staged.assert_called_once_with("encounters")


def test_column_checks_compute_stays_once(spark, tiny_dir, plan_of, monkeypatch):
    monkeypatch.setattr(quality, "checkpoint", Mock(wraps=quality.checkpoint))
    checks_df = quality.column_checks(spark, tiny_dir)
    plans = [plan_of(call.args[0]) for call in quality.checkpoint.mock_calls] + [
        plan_of(checks_df)
    ]
    # Procedures are read only to compute stays, so one scan means stays are computed once.
    assert len(find_table_scans("\n\n".join(plans), "raw_procedures")) == 1


def test_row_numbering_shuffles_input_rows_once(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    plan = plan_of(with_row_number(df, ["parity"], [df.id]))
    assert plan.count("shufflepartitionidpassthrough") == 1
    # The other two shuffles move only one row per partition.
    assert plan.count("hashpartitioning") == 2


def test_extract_files_are_repartitioned_by_file_id_and_parsed_once(
    spark, tiny_dir, plan_of
):
    plan = plan_of(inspect_extract_files(spark, tiny_dir).where("status = 'ok'"))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["file_id"]
    assert plan.count("transform(regexp_extract_all(") == 1
