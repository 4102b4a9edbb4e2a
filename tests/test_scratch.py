"""Test that scratch files go to the cluster's shared directory, never to node-local disk."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from wardmetrics.sources import files
from wardmetrics.sources.scratch import checkpoint, scratch_folder


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint(spark.range(1))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    entries_before = files.list_folder(spark, checkpoint_dir)
    assert checkpoint(spark.range(3)).count() == 3
    assert len(files.list_folder(spark, checkpoint_dir)) == len(entries_before) + 1


def test_scratch_folders_are_unique_and_under_configured_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", Mock(return_value=f"{tmp_path}/"))
    folders = {Path(scratch_folder(spark, "work")) for _ in range(2)}
    assert len(folders) == 2 and folders == set(tmp_path.iterdir())


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "work")
