"""Test that incrementally updated tables neither lose nor duplicate rows."""

from pathlib import Path

import pytest

from tests.support import collect_by_key
from wardmetrics.operators.frames import literal_table
from wardmetrics.sources import incremental
from wardmetrics.sources.buckets import Buckets
from wardmetrics.sources.incremental import BATCH, DELETED, BatchLog, KeyedTable
from wardmetrics.sources.scratch import checkpoint, releasing_checkpoints

SCHEMA = f"key string, rank int, value string, {DELETED} boolean"


def rows(spark, *records):
    return literal_table(
        spark, [(*record, record[2] is None) for record in records], SCHEMA
    )


def test_batch_log_reads_committed_batches_exactly_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.read().collect() == []
    log.append(0, spark.range(2))
    log.append(0, spark.range(50))
    log.append(1, spark.range(2, 3))

    # Remove the _SUCCESS marker to simulate an interrupted write.
    (tmp_path / "_batch=1" / "_SUCCESS").unlink()
    assert (log.latest(), log.read().count()) == (0, 2)
    log.append(1, spark.range(2, 4))
    assert sorted(BatchLog(spark, str(tmp_path)).read().collect()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("buckets", [None, Buckets("id", 2)])
def test_uncommitted_batches_are_skipped_and_never_deleted(spark, tmp_path, buckets):
    def open_log():
        return BatchLog(spark, str(tmp_path), buckets=buckets)

    open_log().append(0, spark.range(2))
    for batch_dir in "_batch=1", "retry_1/_batch=1":
        open_log().append(1, spark.range(90, 99))
        (tmp_path / batch_dir / "_SUCCESS").unlink()
    existing_files = set(tmp_path.rglob("*.parquet"))
    log = open_log()
    log.append(1, spark.range(2, 4))
    log.append(2, spark.range(4, 5))
    result_df = open_log().read_numbered(log.batches())
    assert collect_by_key(result_df, "id", BATCH) == {0: 0, 1: 0, 2: 1, 3: 1, 4: 2}
    log.retire(3)
    assert set(tmp_path.rglob("*.parquet")) == existing_files and log.batches() == [0]


def test_latest_batch_wins_without_precedence_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.store_snapshot(
        0, rows(spark, ("a", 9, "old"), ("b", 9, "old"), (None, 9, "old"))
    )
    table.upsert(1, rows(spark, ("a", 0, None), (None, 0, "new"), ("c", 5, "first")))
    table.upsert(2, rows(spark, ("c", 0, "second")))
    assert collect_by_key(table.read(), "key", "value") == {
        "b": "old",
        None: "new",
        "c": "second",
    }
    assert collect_by_key(table.read(1), "key", "value")["c"] == "first"


def test_compaction_preserves_precedence_and_tombstones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], ["rank"])
    table.upsert(0, rows(spark, ("a", 5, "newest"), ("b", 1, "old"), ("c", 1, "old")))
    table.upsert(1, rows(spark, ("b", 5, None)))
    assert (tmp_path / "snapshots" / "_batch=1" / "_SUCCESS").exists()
    table.upsert(2, rows(spark, ("a", 3, "late"), ("b", 3, "late"), ("c", 3, "newer")))
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"], ["rank"])
    assert reopened_table.version == 2
    assert collect_by_key(reopened_table.read(), "key", "value") == {
        "a": "newest",
        "c": "newer",
    }


def test_compacts_small_batches_without_rewriting_large_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    snapshot_df = spark.range(5000).selectExpr(
        "string(id)", "0", "sha1(string(id))", "false"
    )
    table.store_snapshot(0, snapshot_df.toDF("key", "rank", "value", DELETED))
    for version in range(1, 6):
        table.upsert(
            version, rows(spark, ("0", 0, f"v{version}"), (str(version), 0, None))
        )
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["_batch=0"]
    assert len({name.split("_batch=")[1][0] for name in table.read().inputFiles()}) == 3
    values = collect_by_key(table.read(), "key", "value")
    assert (len(values), values["0"]) == (4995, "v5")


def test_repeated_upserts_expire_old_snapshots_and_release_checkpoints(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 4)
    checkpoint(spark.range(1))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    table = KeyedTable(spark, str(tmp_path), ["key"], keep_snapshots=2)
    for version in range(40):
        with releasing_checkpoints():
            table.upsert(
                version, checkpoint(rows(spark, (str(version % 7), version, "x")))
            )
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints
    assert (
        len(list(tmp_path.glob("snapshots/*"))) == 2
        and len(list(tmp_path.glob("*/*"))) < 10
    )
    assert sorted(collect_by_key(table.read(), "key", "rank").values()) == list(
        range(33, 40)
    )
    with pytest.raises(LookupError):
        table.read(3)
