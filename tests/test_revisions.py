"""Tests that revisions produce the same tables regardless of batching or arrival order."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_definition,
    collect_by_key,
    make_extract,
    patient,
    make_stay,
    make_visit,
)
from wardmetrics import Extract
from wardmetrics.revisions.encounters import EncounterStore, split_by_time
from wardmetrics.revisions.mart import MartStore
from wardmetrics.sources import incremental


def make_revisions(spark, revision_id, *encounters, voided=False):
    raw_df = make_extract(spark, encounters=encounters).raw["raw_encounters"]
    revised_at_expr = "TIMESTAMP_NTZ '2024-01-01' AS revised_at"
    return raw_df.selectExpr(
        "*", f"{revision_id}L AS revision_id", revised_at_expr, f"{voided} AS voided"
    )


def test_applying_batches_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    extract = Extract.read(spark, awkward_dir)
    store = EncounterStore(spark, str(tmp_path))
    batches = split_by_time(extract.raw["encounter_revisions"], 3)
    with pytest.raises(RuntimeError):
        store.apply(batches[0])
    store.initialize(extract)
    for batch in [*reversed(batches), batches[1]]:
        store.apply(batch)
    store.initialize(extract)
    assert_matches_definition(store.read(), "merge_encounter_revisions", awkward_dir)


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    readmission = make_stay("return", "a", "2020-01-10T00:00:00", "2020-01-11T00:00:00")
    extract = make_extract(
        spark,
        patients=[patient(patient_id) for patient_id in "abcd"],
        encounters=[
            *(
                make_stay(
                    patient_id, patient_id, "2020-01-01T00:00:00", "2020-01-02T00:00:00"
                )
                for patient_id in "abc"
            ),
            readmission,
            make_stay("recent", "d", "2020-06-01T00:00:00", "2020-06-02T00:00:00"),
        ],
    )
    encounter_store = EncounterStore(spark, str(tmp_path / "encounters"))
    mart_store = MartStore(spark, str(tmp_path / "mart"))
    encounter_store.initialize(extract)
    mart_store.refresh(extract, encounter_store)

    def collect_flags():
        return collect_by_key(mart_store.read(), "encounter_id", "readmitted_30d")

    assert collect_flags() == {"a": True, "b": False, "c": False, "return": False}

    # Reassign the readmission to another patient, and advance the extract end with an unknown patient's visit.
    encounter_store.apply(make_revisions(spark, 1, {**readmission, "patient": "b"}))
    encounter_store.apply(
        make_revisions(spark, 2, make_visit("late", "stranger", "2021-01-01T00:00:00"))
    )
    mart_store.refresh(extract, encounter_store)
    mart_store.refresh(extract, encounter_store)
    assert collect_flags() == {
        "a": False,
        "b": True,
        "c": False,
        "return": False,
        "recent": False,
    }
    changes_df = mart_store.table.changes(0, 2).select(
        "encounter_id", "patient_id", incremental.DELETED
    )
    assert sorted(changes_df.collect()) == [
        ("a", "a", False),
        ("b", "b", False),
        ("recent", "d", False),
        ("return", "a", True),
        ("return", "b", False),
    ]

    encounter_store.apply(
        make_revisions(spark, 3, {"id": "late"}, {"id": "return"}, voided=True)
    )
    mart_store.refresh(extract, encounter_store)
    assert collect_flags() == {"a": False, "b": False, "c": False}


def open_stores(spark, base_dir, **store_options):
    encounter_store = EncounterStore(
        spark, str(base_dir / "encounters"), **store_options
    )
    return encounter_store, MartStore(spark, str(base_dir / "mart"))


def make_single_stay_extract(spark, patient_ids):
    stays = [
        make_stay(patient_id, patient_id, "2020-01-01", "2020-01-03")
        for patient_id in patient_ids
    ]
    extract_end_visit = make_visit("last", "stranger", "2021-01-01")
    return make_extract(
        spark,
        patients=list(map(patient, patient_ids)),
        encounters=[*stays, extract_end_visit],
    )


def test_single_patient_revision_reads_only_affected_buckets(spark, tmp_path):
    patient_ids = [f"p{n}" for n in range(30)]
    extract, (encounter_store, mart_store) = make_single_stay_extract(
        spark, patient_ids
    ), open_stores(spark, tmp_path)
    encounter_store.initialize(extract)
    mart_store.refresh(extract, encounter_store)

    # Corrupt the unaffected buckets so that reading any of them fails the job.
    unaffected_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("_bucket=*/*.parquet")
        if "p0" not in pq.ParquetFile(path).read()[0].to_pylist()
    }
    assert len(unaffected_files) > 30
    for path in unaffected_files:
        path.write_bytes(b"not parquet")
    encounter_store, mart_store = open_stores(spark, tmp_path)
    encounter_store.apply(
        make_revisions(spark, 1, make_stay("p0", "p0", "2020-01-01", "2020-01-06"))
    )
    mart_store.refresh(make_extract(spark), encounter_store)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    stay_lengths = collect_by_key(
        mart_store.read(), "encounter_id", "length_of_stay_days"
    )
    assert stay_lengths == dict.fromkeys(patient_ids, 2) | {"p0": 5}


def test_interrupted_refresh_recovers_after_encounter_snapshot_expires(
    spark, tmp_path, monkeypatch
):
    extract = make_single_stay_extract(spark, "abc")
    encounter_store, mart_store = open_stores(spark, tmp_path, keep_snapshots=1)
    encounter_store.initialize(extract)
    mart_store.refresh(extract, encounter_store)

    def raise_interrupted(*_):
        raise InterruptedError

    encounter_store.apply(
        make_revisions(spark, 1, make_stay("back", "a", "2020-01-10", "2020-01-11"))
    )
    monkeypatch.setattr(mart_store.table, "upsert", raise_interrupted)
    with pytest.raises(InterruptedError):
        mart_store.refresh(extract, encounter_store)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "COMPACT_AFTER", 1)
        patch.setattr(incremental, "SNAPSHOT_AT_SHARE", 0)
        encounter_store.apply(make_revisions(spark, 2, {"id": "b"}, voided=True))
    assert [path.name for path in tmp_path.glob("encounters/snapshots/_batch=*")] == [
        "_batch=2"
    ]

    encounter_store, mart_store = open_stores(spark, tmp_path, keep_snapshots=None)
    assert not encounter_store.table.keeps(1)
    mart_store.refresh(extract, encounter_store)
    flags = collect_by_key(mart_store.read(), "encounter_id", "readmitted_30d")
    assert flags == {"a": True, "back": False, "c": False}


def test_store_with_only_empty_batches_is_readable_after_reopening(spark, tmp_path):
    encounter_store = EncounterStore(spark, str(tmp_path))
    encounter_store.initialize(make_extract(spark))
    encounter_store.apply(make_revisions(spark, 1))
    assert EncounterStore(spark, str(tmp_path)).read().collect() == []
