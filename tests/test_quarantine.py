"""Tests that the quarantine step assigns each row one outcome in a single pass over its table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    largest_partition_share,
    patient,
    make_raw_tables,
    result,
    make_visit,
    work_done,
)
from wardmetrics import Extract
from wardmetrics.plans import quarantine
from wardmetrics.plans.warehouse import ACCEPTED, QUARANTINE, Warehouse
from wardmetrics.sources.tables import TableFolder


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes the given rows as raw Parquet tables."""

    def write_raw_tables(**rows_by_table):
        for table_name, table in make_raw_tables(**rows_by_table).items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
        return TableFolder(spark, str(tmp_path))

    return write_raw_tables


def test_table_is_scanned_once_for_accepted_and_quarantine_layers(spark, stored):
    codes = ["a"] * 998 + [None, ""]
    raw = stored(observations=[result("p", None, code, "1") for code in codes])
    warehouse = Warehouse.temporary(spark)
    with work_done(spark) as metrics:
        quarantine.quarantine(raw, warehouse)
    assert 1 <= metrics["rows_read"] / len(codes) < 1.1
    assert warehouse[ACCEPTED]["raw_observations"].count() == 998
    assert warehouse[QUARANTINE]["raw_observations"].count() == 2
    assert (
        len(list(Path(warehouse[ACCEPTED].folder.removeprefix("file:")).glob("raw_*")))
        == 6
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize("copies", [2, 40], ids=["ordinary", "hot"])
def test_classifies_nulls_exact_duplicates_and_conflicting_rows(spark, stored, copies):
    expected_rows = [
        ("a", "stranger", "wellness", "unknown_patient"),
        ("a", "p", "wellness", "kept"),
        *[("a", "p", "wellness", "repeated_id")] * copies,
        ("a", "p", "emergency", "repeated_id"),
        *[("b", "p", "?", "unknown_class")] * copies,
        *[(None, "p", "wellness", "null_value")] * copies,
        ("", "stranger", "?", "null_value"),
        ("c", None, "wellness", "null_value"),
        ("c", "p", None, "kept"),
    ]
    raw = stored(
        patients=[patient("p")] * copies,
        encounters=[
            make_visit(visit_id, patient_id, None, visit_class)
            for visit_id, patient_id, visit_class, _ in expected_rows
        ],
        conditions=[{"patient": "stranger"}],
        medications=[{}, {}],
    )
    warehouse = Warehouse.temporary(spark)
    quarantine.quarantine(raw, warehouse)
    accepted = warehouse[ACCEPTED]
    quarantined = warehouse[QUARANTINE]
    columns = ["id", "patient", "encounterclass"]
    accepted_rows = accepted["raw_encounters"].selectExpr(*columns, "'kept'").collect()
    assert_same_rows(
        accepted_rows
        + quarantined["raw_encounters"].select(*columns, "outcome").collect(),
        expected_rows,
    )
    expected_counts = {
        "raw_patients": (1, copies - 1),
        "raw_conditions": (0, 1),
        "raw_medications": (2, 0),
        "raw_procedures": (0, 0),
    }
    for table_name, expected in expected_counts.items():
        assert (
            accepted[table_name].count(),
            quarantined[table_name].count(),
        ) == expected
        assert accepted[table_name].dtypes == raw[table_name].dtypes
        assert quarantined[table_name].dtypes == [
            *raw[table_name].dtypes,
            ("outcome", "string"),
        ]


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize("name", ["placeholder", None])
def test_hot_id_rows_are_distributed_across_partitions(stored, monkeypatch, name):
    monkeypatch.setattr(quarantine, "ROWS_PER_SLICE", 10)
    classified_df = quarantine._classify_raw_rows(
        Extract(stored(patients=[patient(name)] * 1000)), "patients", None
    )
    assert largest_partition_share(classified_df.filter("outcome <> 'kept'")) < 0.35
