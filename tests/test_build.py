"""Test the encounter statistics that a build collects before writing tables."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_by_key,
    patient,
    make_raw_tables,
    make_stay,
    make_visit,
)
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.plans.build import Build
from wardmetrics.plans.warehouse import INTERMEDIATE, MARTS, Warehouse
from wardmetrics.sources.tables import TableFolder
from wardmetrics.staging.period import Period

STAY = make_stay("e", "p", "2020-01-01T00:00:00", "2020-01-02T00:00:00")


def build(spark, raw_dir, strict=False, **rows):
    for name, table in make_raw_tables(**rows).items():
        pq.write_table(table, raw_dir / f"{name}.parquet")
    raw = TableFolder(spark, str(raw_dir))
    warehouse = Warehouse.temporary(spark)
    Build(raw, raw["code_lists"], warehouse, strict=strict).run()
    return warehouse


def test_period_and_hot_key_detection_need_no_extra_scans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Period, "of", Mock(wraps=Period.of))
    monkeypatch.setattr(HotKeys, "find", Mock(wraps=HotKeys.find))
    # Only the encounter with a null ID, patient and start ends after the stay's follow-up window.
    last_encounter = make_stay(
        None, None, None, "2021-06-01T00:00:00", encounterclass=None
    )
    encounters = [STAY, STAY, make_visit("timeless", "", ""), last_encounter]
    warehouse = build(spark, tmp_path, patients=[patient("p")], encounters=encounters)
    Period.of.assert_not_called()
    assert not any(
        "encounter_class" in call.args[0].columns for call in HotKeys.find.mock_calls
    )
    mart = warehouse[MARTS]["readmission_mart"]
    assert collect_by_key(mart, "encounter_id", "readmitted_30d") == {"e": False}


def test_build_does_not_parse_timestamps_for_skipped_marts(spark, tmp_path):
    # This visit's timestamp is intentionally invalid.
    encounters = [STAY, make_visit("v", "p", "yesterday")]
    warehouse = build(
        spark, tmp_path, True, patients=[patient("p")] * 2, encounters=encounters
    )
    assert warehouse[INTERMEDIATE]["inpatient_stays"].count() == 1
    assert not warehouse[MARTS].has("readmission_mart")
