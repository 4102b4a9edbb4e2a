"""Crash-safe Parquet tables that are written incrementally, one batch at a time.

Each batch is written to its own numbered folder and becomes visible only once committed. Committed
batches are immutable, so writes are atomic for readers and replaying a batch is a no-op. A partial
write left by an interrupted job stays in place and is ignored, and the batch is rewritten under a
``retry_<n>`` folder. Each table must have one writer at a time.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count, groupby
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number
from pyspark.sql.types import StructType

from wardmetrics.operators.frames import literal_table, union_all
from wardmetrics.sources import files
from wardmetrics.sources.buckets import BUCKET, Buckets
from wardmetrics.sources.tables import is_write_complete, write_table

BATCH = "_batch"
DELETED = "is_deleted"

# Tiered compaction: once a tier accumulates this many change batches, they are compacted into one
# batch in the next tier, so a row is rewritten once per tier. The snapshot is rewritten only when
# pending changes reach a fraction of its size, keeping that cost proportional to the new data too.
COMPACT_AFTER = 16
TIERS = 3
SNAPSHOT_AT_SHARE = 0.5


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` for each key, ranking nulls last.

    Spark also applies the top-1 limit before the shuffle, so skewed keys stay cheap.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, precedence))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


class BatchLog:
    """An append-only table. Pass ``schema`` if it may be read before the first batch is written."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        buckets: Buckets | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._buckets = buckets
        self._written: dict[int, str] = {}
        # An empty bucketed batch has no data files from which a later run could infer the schema.
        self._schema_file = f"{folder}/schema.json"
        if buckets and not schema and files.exists(spark, self._schema_file):
            schema = StructType.fromJson(files.read_json(spark, self._schema_file))
        self.schema = schema

    def _locate(self, batch_id: int) -> tuple[str, bool]:
        """Return the batch's path, skipping partial writes, and whether it is committed."""
        for attempt in count():
            base_path = f"{self._folder}/retry_{attempt}" if attempt else self._folder
            path = f"{base_path}/{BATCH}={batch_id}"
            if (
                is_committed := is_write_complete(self._spark, path)
            ) or not files.exists(self._spark, path):
                return path, is_committed

    def _path(self, batch_id: int) -> str:
        return self._locate(batch_id)[0]

    def _started(self) -> list[int]:
        names = files.list_folder(self._spark, self._folder)
        return sorted(
            int(name.partition("=")[2]) for name in names if name.startswith(BATCH)
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._locate(batch_id)[1]

    def batches(self, after: int = -1, up_to: float = float("inf")) -> list[int]:
        """Return the committed batch IDs in ``(after, up_to]``, in ascending order."""
        return [
            batch_id
            for batch_id in self._started()
            if after < batch_id <= up_to and self.has(batch_id)
        ]

    def latest(self, up_to: float = float("inf")) -> int | None:
        """Return the latest committed batch ID at or before ``up_to``, if any."""
        candidates = (
            batch_id for batch_id in reversed(self._started()) if batch_id <= up_to
        )
        return next(filter(self.has, candidates), None)

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total stored size of the given batches in bytes."""
        return sum(
            files.size(self._spark, self._path(batch_id)) for batch_id in batch_ids
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        partition_cols = [BUCKET] if self._buckets else []
        df = self._buckets.assign(df) if self._buckets else df
        self.schema = self.schema or df.schema
        path, is_committed = self._locate(batch_id)
        if not is_committed:
            if self._buckets and not files.exists(self._spark, self._schema_file):
                files.publish_json(
                    self._spark, self._schema_file, df.schema.jsonValue()
                )
            write_table(df, path, *partition_cols)
            self._written[batch_id] = path

    def retire(self, before: int) -> None:
        """Delete batches with IDs below ``before``, but only those written by this instance."""
        for batch_id in sorted(
            batch_id for batch_id in self._written if batch_id < before
        ):
            files.remove_own_folder(self._spark, self._written.pop(batch_id))

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, with each row's batch ID in the ``BATCH`` column."""
        if not batch_ids:
            return literal_table(self._spark, [], self.schema).withColumn(BATCH, lit(0))
        paths_by_base = groupby(
            sorted(map(self._path, batch_ids), key=dirname), dirname
        )
        return union_all(
            [self._scan(base_path, list(paths)) for base_path, paths in paths_by_base]
        )

    def _scan(self, base_path: str, paths: list[str]) -> DataFrame:
        reader = self._spark.read.option("basePath", base_path)
        if self.schema:
            reader = reader.schema(self.schema)
        df = reader.parquet(*paths)
        # Spark discovers partition columns from file paths, and empty batches may have no files.
        partition_cols = [BATCH, BUCKET] if self._buckets else []
        return df.withColumns(
            {name: lit(0) for name in partition_cols if name not in df.columns}
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_numbered(self.batches()).drop(BATCH)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change batches.

    Upsert cost scales with the batch size, not the table size. Each key resolves to the row with
    the highest ``precedence``, with ties going to the latest batch. If that row has ``DELETED``
    set, it acts as a tombstone and the key is omitted from reads.

    ``buckets`` must use a column that is immutable per key, and must never change for the table.
    ``keep_snapshots`` sets how many snapshots to retain. Older versions can no longer be read, and
    their folders are deleted if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        schema: StructType | str | None = None,
        buckets: Buckets | None = None,
        keep_snapshots: int | None = None,
    ) -> None:
        self._key = list(key)
        self._precedence = list(precedence)
        self._keep_snapshots = keep_snapshots
        log_names = [
            "snapshots",
            "changes",
            *(f"tier_{tier}" for tier in range(1, TIERS)),
        ]
        self._snapshots, *self._tiers = (
            BatchLog(spark, f"{folder}/{name}", schema, buckets) for name in log_names
        )
        self._changes = self._tiers[0]

    @property
    def version(self) -> int | None:
        """The version of the latest committed snapshot or change batch, if any."""
        latest_ids = [log.latest() for log in (self._snapshots, self._changes)]
        return max(
            (batch_id for batch_id in latest_ids if batch_id is not None), default=None
        )

    def keeps(self, version: float) -> bool:
        """Return whether a version and the changes after it are still readable."""
        # An earlier run with shorter retention may already have deleted this version.
        latest_ids = (log.latest(version) for log in (self._snapshots, self._changes))
        was_deleted = all(batch_id is None for batch_id in latest_ids) and bool(
            self._snapshots.batches()
        )
        return version >= self._oldest_kept() and not was_deleted

    def store_snapshot(self, version: int, df: DataFrame) -> None:
        """Write a full snapshot as of ``version``, superseding the folders of earlier versions."""
        self._snapshots.append(version, df)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Write a change batch (at most one row per key) unless ``version`` is already committed."""
        self._changes.append(version, df)
        for log in (self._snapshots, *self._tiers):
            log.schema = log.schema or self._changes.schema
        for tier, log in enumerate(self._tiers):
            pending = self._pending(self._snapshots.latest(), version)
            if len(pending.get(log, ())) < COMPACT_AFTER:
                return
            if self._outweigh_snapshot(pending):
                self.store_snapshot(version, self._merged(version))
                self._retire()
            elif tier + 1 < TIERS:
                compacted_df = self._winners(log.read_numbered(pending[log]))
                self._tiers[tier + 1].append(version, compacted_df)

    def read(
        self, version: float = float("inf"), where: Column | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        ``where`` is applied before the merge, so it must evaluate the same for all rows of a key.
        """
        if not self.keeps(version):
            raise LookupError(
                f"Version {version} is older than the snapshots that are kept"
            )
        df = self._merged(version, where)
        return df.filter(~col(DELETED)).drop(DELETED) if DELETED in df.columns else df

    def changes(self, after: int, up_to: int) -> DataFrame:
        """Read all changes in versions ``(after, up_to]``, whether or not they took effect."""
        return self._changes.read_numbered(self._changes.batches(after, up_to)).drop(
            BATCH, BUCKET
        )

    def _pending(
        self, snapshot_id: int | None, version: float
    ) -> dict[BatchLog, list[int]]:
        """Return the fewest batches needed to bring a snapshot up to ``version``, by tier."""
        last_id = -1 if snapshot_id is None else snapshot_id
        pending = {}
        for log in reversed(self._tiers):
            if batch_ids := log.batches(last_id, version):
                pending[log], last_id = batch_ids, batch_ids[-1]
        return pending

    def _outweigh_snapshot(self, pending: dict[BatchLog, list[int]]) -> bool:
        pending_bytes = sum(log.size(batch_ids) for log, batch_ids in pending.items())
        return pending_bytes >= SNAPSHOT_AT_SHARE * self._snapshots.size(
            self._snapshots.batches()[-1:]
        )

    def _oldest_kept(self) -> int:
        snapshot_ids = self._snapshots.batches() if self._keep_snapshots else []
        at_retention_limit = snapshot_ids and len(snapshot_ids) >= self._keep_snapshots
        return snapshot_ids[-self._keep_snapshots] if at_retention_limit else 0

    def _retire(self) -> None:
        oldest_retained = self._oldest_kept()
        for log in (*self._tiers, self._snapshots):
            log.retire(oldest_retained)

    def _merged(self, version: float, where: Column | None = None) -> DataFrame:
        def scan(log: BatchLog, batch_ids: list[int]) -> DataFrame:
            df = log.read_numbered(batch_ids)
            return (df.filter(where) if batch_ids and where is not None else df).drop(
                BUCKET
            )

        snapshot_id = self._snapshots.latest(version)
        pending_dfs = [
            scan(*tier) for tier in self._pending(snapshot_id, version).items()
        ]
        if snapshot_id is None:
            return self._winners(union_all(pending_dfs or [scan(self._changes, [])]))
        snapshot_df = scan(self._snapshots, [snapshot_id])
        if not pending_dfs:
            return snapshot_df.drop(BATCH)

        # Deduplicate only the changed keys. As long as they are few, the snapshot is not shuffled.
        changes_df = union_all(pending_dfs)
        join_condition = reduce(
            Column.__and__,
            (snapshot_df[k].eqNullSafe(changes_df[k]) for k in self._key),
        )
        candidates_df = changes_df
        if self._precedence:
            candidates_df = snapshot_df.join(
                changes_df, join_condition, "left_semi"
            ).unionByName(changes_df)
        unchanged_df = snapshot_df.join(changes_df, join_condition, "left_anti").drop(
            BATCH
        )
        return unchanged_df.unionByName(self._winners(candidates_df))

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self._key, [*self._precedence, BATCH]).drop(BATCH)
