"""Test the load, build and reconcile stages and the resumable refresh."""

import csv
import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, expr, isnull, lit

from tests.support import (
    assert_matches_definition,
    collect_by_key,
    patient,
    make_raw_tables,
    make_stay,
    make_visit,
    work_done,
)
from wardmetrics import Rules, cli
from wardmetrics.plans.build import Build
from wardmetrics.plans.load import EXTRACT_TABLES, load_extract, get_load_stats
from wardmetrics.plans.quarantine import quarantine_and_publish
from wardmetrics.plans.reconcile import audit_records, reconcile_extract
from wardmetrics.plans.refresh import Refresh
from wardmetrics.plans.warehouse import (
    INTERMEDIATE,
    MARTS,
    QUARANTINE,
    RAW,
    JobFailedError,
    Warehouse,
)
from wardmetrics.quality import checks
from wardmetrics.risk.evaluation import STANDARD_LEARNERS
from wardmetrics.risk.features import FEATURES
from wardmetrics.risk.models import Boosting
from wardmetrics.sources.csv_extract import CsvExtract
from wardmetrics.sources.scratch import checkpoint
from wardmetrics.sources.tables import TableFolder
from wardmetrics.sources.versions import Draft


@pytest.fixture
def csv_dir(tiny_dir, tmp_path):
    """Write the smallest sample as a CSV extract, one file per table."""
    folder = tmp_path / "csv"
    folder.mkdir()
    for name in EXTRACT_TABLES:
        table = pq.read_table(f"{tiny_dir}/raw_{name}.parquet")
        with (folder / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(map(str.upper, table.column_names))
            writer.writerows(row.values() for row in table.to_pylist())
    return str(folder)


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def refresh(spark, csv_dir, tiny_dir, warehouse):
    return Refresh(csv_dir, warehouse, TableFolder(spark, tiny_dir)["code_lists"])


def append_line(csv_dir, table, line):
    with Path(csv_dir, f"{table}.csv").open("a") as file:
        file.write(line + "\n")


def test_interrupted_refresh_resumes_and_publishes_all_outputs(
    spark, refresh, warehouse, tiny_dir, monkeypatch
):
    monkeypatch.setitem(STANDARD_LEARNERS, Boosting.name, Boosting(max_trees=10))
    assert refresh.run(stop_after="build") == ["load", "build"]
    assert replace(refresh).run() == ["reconcile", "model"]

    published = {
        "staging": "stage_observations",
        INTERMEDIATE: "inpatient_stays",
    }.items()
    for layer, name in [
        *published,
        (MARTS, "readmission_mart"),
        (MARTS, "quality_measures"),
    ]:
        assert_matches_definition(
            spark.table(warehouse[layer].catalog_name(name)), name, tiny_dir
        )
    report = warehouse.read_report("readmission_model")
    assert list(report["models"]) == ["logistic_regression", "gradient_boosting"]
    assert (
        set(report["logistic_coefficients"]) == set(report["features"]) == set(FEATURES)
    )
    row_counts = collect_by_key(refresh.outputs(), "output_name", "row_count")
    assert len(row_counts) == 15
    assert (row_counts["reconciliation"], row_counts["readmission_model"]) == (
        6,
        report["index_stays"],
    )

    assert refresh.run(stop_after="load") == ["load"]
    assert collect_by_key(refresh.outputs(), "output_name", "row_count") == row_counts
    staged_df = spark.table(warehouse["staging"].catalog_name("stage_patients"))
    assert len(staged_df.collect()) == row_counts["raw_patients"]


def test_refresh_restarts_when_inputs_change(refresh, csv_dir):
    assert refresh.run(stop_after="load") == ["load"]
    assert refresh.run(stop_after="load") == []
    append_line(csv_dir, "payers", "new,,")
    assert refresh.run(stop_after="load") == ["load"]
    assert replace(refresh, rules=Rules(readmission_window_days=7)).run("load") == [
        "load"
    ]


def test_failed_stage_skips_downstream_stages(refresh, warehouse):
    with pytest.raises(JobFailedError, match="unique of stage_encounters.encounter_id"):
        replace(refresh, strict=True).run()
    assert warehouse.read_report("data_checks")["passed"] is False
    assert warehouse.read_report("reconciliation") is None
    assert not warehouse[MARTS].has("readmission_mart")


def test_load_with_missing_source_file_publishes_nothing(csv_dir, warehouse):
    with pytest.raises(FileNotFoundError, match="devices"):
        load_extract(csv_dir, warehouse, ["payers", "devices"])
    assert not warehouse[RAW].has("raw_payers")


def test_table_is_not_readable_after_failed_initial_load(csv_dir, warehouse):
    append_line(csv_dir, "payers", "too,few")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_extract(csv_dir, warehouse, ["payers"])
    with pytest.raises(FileNotFoundError):
        warehouse[RAW]["raw_payers"]


def test_malformed_record_leaves_previous_load_intact(csv_dir, warehouse):
    tables = ["providers", "payers"]
    row_counts = collect_by_key(
        load_extract(csv_dir, warehouse, tables), "table_name", "row_count"
    )
    append_line(csv_dir, "providers", "new,,,,")
    append_line(csv_dir, "payers", "too,few")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_extract(csv_dir, warehouse, tables)
    assert {
        table: warehouse[RAW][f"raw_{table}"].count() for table in tables
    } == row_counts


def count_lines(csv_dir):
    return sum(path.read_bytes().count(b"\n") for path in Path(csv_dir).iterdir())


@pytest.mark.parametrize("record", ["too,few", 'too,"few\nin two lines"'])
def test_malformed_extract_is_rejected_after_one_scan(
    spark, csv_dir, warehouse, record
):
    append_line(csv_dir, "payers", record)
    with work_done(spark) as metrics, pytest.raises(
        Exception, match="wrong number of fields"
    ):
        load_extract(csv_dir, warehouse)
    assert 1 <= metrics["rows_read"] / count_lines(csv_dir) < 1.1
    assert not list(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))


def test_load_shares_initial_scan_across_tables(spark, csv_dir, warehouse):
    with work_done(spark) as single_table_metrics:
        load_extract(csv_dir, warehouse, ["patients"])
    with work_done(spark) as full_load_metrics:
        load_extract(csv_dir, warehouse)
    # Each additional table adds one Spark stage to read its header and one to write it.
    assert full_load_metrics["stages"] - single_table_metrics["stages"] <= 2 * 8
    assert 2 <= full_load_metrics["rows_read"] / count_lines(csv_dir) < 2.1


def test_load_failing_mid_write_publishes_nothing(
    spark, csv_dir, warehouse, monkeypatch
):
    initial_stats = sorted(load_extract(csv_dir, warehouse).collect())
    append_line(csv_dir, "providers", "new,,,,")
    original_write = Draft.write

    def failing_write(draft, name, df):
        fault = assert_true(lit(name != "raw_payers"), "disk full")
        return original_write(draft, name, df.filter(isnull(fault)))

    monkeypatch.setattr(Draft, "write", failing_write)
    with pytest.raises(Exception, match="disk full"):
        load_extract(csv_dir, warehouse)
    assert (
        sorted(get_load_stats(Warehouse(spark, warehouse.root)).collect())
        == initial_stats
    )
    orphaned_paths = warehouse[RAW].superseded()
    assert (
        len(orphaned_paths) >= 8
        and warehouse[RAW].path("raw_providers") not in orphaned_paths
    )


def test_reconciliation_detects_faulty_loader_and_bad_timestamp(
    csv_dir, warehouse, monkeypatch
):
    original_read = CsvExtract.read

    def deduplicating_read(csv_extract, table):
        df = original_read(csv_extract, table)
        return df.dropDuplicates(["patient"]) if table == "conditions" else df

    monkeypatch.setattr(CsvExtract, "read", deduplicating_read)
    append_line(csv_dir, "medications", "yesterday" + "," * 9)
    load_extract(csv_dir, warehouse)
    with pytest.raises(JobFailedError, match="in: conditions, medications$"):
        reconcile_extract(csv_dir, warehouse)
    audit_results = collect_by_key(
        audit_records(csv_dir, warehouse), "table_name", "passed"
    )
    assert [table for table, passed in audit_results.items() if not passed] == [
        "conditions"
    ]
    assert warehouse.read_report("record_audit")["passed"] is False


def test_reconciliation_reports_row_count_and_cost_mismatches_before_failing(
    csv_dir, warehouse
):
    append_line(csv_dir, "encounters", "e" + "," * 11 + "1.01" + "," * 3)
    load_extract(csv_dir, warehouse)
    append_line(csv_dir, "conditions", ",,,,,")
    cost = expr("if(id = 'e', '1.00', total_claim_cost)")
    altered_df = warehouse[RAW]["raw_encounters"].withColumn("total_claim_cost", cost)
    warehouse[RAW].replace("raw_encounters", checkpoint(altered_df))
    with pytest.raises(JobFailedError, match="conditions, total_claim_cost$"):
        reconcile_extract(csv_dir, warehouse)
    report = warehouse.read_report("reconciliation")
    assert report["passed"] is False
    assert report["checks"][-1]["abs_diff"] == 0.01


@pytest.fixture
def build(spark, warehouse, tmp_path):
    """Return a function that runs a strict build on a tiny valid extract with table overrides."""

    def run_build(folder, **overrides):
        defaults = {
            "patients": [patient("p")],
            "encounters": [
                make_stay("e", "p", "2020-01-01T00:00:00", "2020-01-02T00:00:00"),
                make_visit("last", "p", "2021-06-01T00:00:00"),
            ],
        }
        (tmp_path / folder).mkdir()
        for name, table in make_raw_tables(**defaults | overrides).items():
            pq.write_table(table, tmp_path / folder / f"{name}.parquet")
        raw_tables = TableFolder(spark, str(tmp_path / folder))
        return Build(raw_tables, raw_tables["code_lists"], warehouse, strict=True).run()

    return run_build


def test_build_with_unparseable_value_keeps_previous_table(build, warehouse):
    build("clean")
    with pytest.raises(Exception, match="Unreadable time"):
        build("unreadable", medications=[{"patient": "p", "start": "yesterday"}])
    assert warehouse[MARTS]["readmission_mart"].count() == 1


def test_strict_build_skips_only_tables_downstream_of_failed_checks(build, warehouse):
    clean_result = build("clean")
    assert clean_result.passed and len(clean_result.failures) == 18

    orphan_result = build(
        "orphan", conditions=[{"patient": "stranger", "code": "dm"}], encounters=[]
    )
    summary_df = orphan_result.summary().filter(col("layer").isin(INTERMEDIATE, MARTS))
    assert not orphan_result.passed
    assert collect_by_key(
        summary_df, "relation", "status", "blocking_checks", "row_count"
    ) == {
        "chronic_onsets": ("built", 0, 1),
        "inpatient_stays": ("built", 0, 0),
        "readmission_mart": ("skipped", 1, None),
        "quality_measures": ("skipped", 1, None),
    }
    assert warehouse[MARTS]["readmission_mart"].count() == 1


def test_not_null_checks_push_down_filters_and_count_all_missing_values(
    build, monkeypatch, capsys
):
    run_checks = checks.run_checks
    monkeypatch.setattr(checks, "run_checks", Mock(wraps=run_checks))
    values = ["p", " ", "", "", None]
    failures = build(
        "gaps",
        patients=[patient(value, born="") for value in values],
        encounters=[
            make_visit(value, patient_id, None)
            for value, patient_id in zip(values, ["", None, "p", "p", "p"])
        ],
        observations=[
            {"code": value, "type": value_type}
            for value in values
            for value_type in ("numeric", None)
        ],
    ).failures
    assert {
        (check.relation, check.column): count
        for check, count in failures.items()
        if count
    } == {
        ("stage_patients", "patient_id"): 3,
        ("stage_patients", "birth_date"): 5,
        ("stage_encounters", "encounter_id"): 3,
        ("stage_encounters", "patient_id"): 2,
        ("stage_observations", "loinc_code"): 3,
    }
    run_checks(*checks.run_checks.call_args.args).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = [
        f"Or(IsNull({name}),EqualTo({name},))" for name in ("id", "patient", "code")
    ]
    assert [plan.count(predicate) for predicate in pushed_filters] == [2, 1, 1]


def test_unparseable_birth_date_fails_build_even_when_marts_are_skipped(build):
    with pytest.raises(Exception, match="Unreadable date"):
        build("unreadable", patients=[patient("p", born="long ago")] * 2)


def test_quarantine_stores_full_rows_and_overwrites_previous_output(
    spark, warehouse, tmp_path
):
    tables = make_raw_tables(
        patients=[patient("p"), patient("p"), patient("unborn", born="")],
        encounters=[
            make_visit("a", "p", None),
            make_visit("b", "unborn", None),
            make_visit("c", "p", None, "?"),
        ],
    )
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    raw_tables = TableFolder(spark, str(tmp_path))
    warehouse[QUARANTINE].replace("raw_encounters", raw_tables["raw_encounters"])
    quarantine_and_publish(raw_tables, raw_tables["code_lists"], warehouse)
    quarantined = warehouse[QUARANTINE]
    assert quarantined["raw_encounters"].columns == [
        *raw_tables["raw_encounters"].columns,
        "outcome",
    ]
    assert collect_by_key(quarantined["raw_patients"], "id", "outcome") == {
        "p": "repeated_id",
        "unborn": "null_value",
    }
    assert collect_by_key(quarantined["raw_encounters"], "id", "outcome") == {
        "b": "unknown_patient",
        "c": "unknown_class",
    }
    assert warehouse.read_report("data_checks")["passed"] is True


def test_cli_runs_each_stage_individually(spark, csv_dir, tmp_path):
    target = tmp_path / "target"
    code_lists_path = tmp_path / "lists.csv"
    code_lists_path.write_text(
        "list_name,code,category\nchronic_condition,007,diabetes\n"
    )

    def run_cli(*args):
        return cli.main([*args, "--target", str(target), "--prefix", "cli_"])

    assert run_cli("load", "--csv-dir", csv_dir) == 0
    assert run_cli("build", "--strict") == 1
    assert run_cli("build", "--code-lists", str(code_lists_path)) == 0
    assert run_cli("reconcile", "--csv-dir", csv_dir) == 0
    assert run_cli("export") == 0
    assert spark.table("cli_reference.chronic_condition").first().code == "007"
    assert (
        json.loads((target / "reports" / "reconciliation.json").read_text())["passed"]
        is True
    )
    assert (
        (target / "reports" / "quality_measures.csv")
        .read_text()
        .startswith("measure_id,")
    )
