"""Shared streaming job infrastructure: explicit input schemas, checkpoints and idempotent sinks.

Health records can arrive days or years late and must still be counted, so no job sets a watermark.
State therefore grows with key cardinality, and is kept in RocksDB instead of on the executor heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardmetrics.operators.frames import cached
from wardmetrics.sources.buckets import Buckets
from wardmetrics.sources.incremental import KeyedTable

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    A job restarted on the same folder resumes from its checkpoint without data loss or duplicates.
    Tables are versioned by the checkpoint's batch IDs, so use a new folder to start from scratch.
    A running job deletes data older than each table's last ``keep_snapshots`` snapshots.
    """

    input_schema: ClassVar[str]
    keep_snapshots: ClassVar[int | None] = 2

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _table(
        self,
        name: str,
        key: Sequence[str],
        schema: str | None,
        buckets: Buckets | None = None,
    ) -> KeyedTable:
        folder = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark, folder, key, (), schema, buckets, self.keep_snapshots
        )

    def arrivals(
        self, landing_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read Parquet files under ``landing_path`` as a stream, using the job's input schema."""
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing_path, recursiveFileLookup=True)

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query at a ``trigger_interval`` (e.g. "1 minute"), or ``availableNow`` if None.

        ``partitions`` is the number of state store partitions. Every micro-batch commits all of
        them, so one per core works well. It defaults to the session's shuffle partitions and
        cannot change after the first run.
        """
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # The query copies the session config at startup, so the overrides can be reverted afterward.
        with _override_spark_conf(self.spark, settings):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


def build_upsert_writer(
    updates_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build an update-mode writer that transforms each micro-batch and upserts it into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State commits only if the batch is computed, so materialize it even if already written.
        with cached(batch_df):
            table.upsert(batch_id, transform(batch_df))

    return updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
