"""Working storage that outlives any executor: the shared folder in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.sources import files

_checkpoints_to_release: ContextVar[list[DataFrame]] = ContextVar("checkpoints")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = files.make_temporary_folder(
            spark, f"file:{tempfile.gettempdir()}", "wardmetrics"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    _get_checkpoint_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _checkpoints_to_release.get([]).append(checkpointed_df)
    return checkpointed_df


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """Delete checkpoints created in this context on exit, so they do not accumulate in loops."""
    checkpoints: list[DataFrame] = []
    token = _checkpoints_to_release.set(checkpoints)
    try:
        yield
    finally:
        _checkpoints_to_release.reset(token)
        for rows in checkpoints:
            folder = (
                rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            )
            files.remove_own_folder(rows.sparkSession, folder)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage for the lifetime of the Spark application."""
    return files.make_temporary_folder(spark, _get_checkpoint_folder(spark), purpose)


def scoped_scratch_folder(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Create an empty folder in shared storage for the duration of a ``with`` block."""
    return files.temporary_folder(spark, _get_checkpoint_folder(spark), purpose)
