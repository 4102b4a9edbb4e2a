"""A persisted encounter table that supports updates, inserts and deletes.

The current version of an encounter is the latest by ``revised_at``, then by ``revision_id``; the
original has the lowest precedence. A voided encounter is stored as a versioned tombstone. The
result is therefore the same regardless of how revisions are batched, ordered or replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, width_bucket

from wardmetrics.operators.frames import union_all
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.sources.buckets import DEFAULT_BUCKETS, Buckets
from wardmetrics.sources.incremental import DELETED, KeyedTable, deduplicate_by_key
from wardmetrics.sources.tables import TableFolder
from wardmetrics.staging.extract import Extract
from wardmetrics.staging.layouts import ENCOUNTERS

# The encounter columns that the two marts are computed from.
ANALYSED_COLUMNS = (
    "encounter_id",
    "patient_id",
    "encounter_class",
    "started_at",
    "ended_at",
    "encounter_description",
    "total_claim_cost",
)
KEEP_SNAPSHOTS = 2

_KEY = ["encounter_id"]
_PRECEDENCE = ["revised_at", "revision_id"]


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each encounter, cast to the staging schema."""
    typed_revisions = revisions.selectExpr(
        *ENCOUNTERS.projection(revisions.columns), *_PRECEDENCE, f"voided AS {DELETED}"
    )
    return deduplicate_by_key(typed_revisions, _KEY, _PRECEDENCE)


def revised_extract(extract: Extract, revisions: DataFrame) -> Extract:
    """Apply revisions to the extract, keeping only the encounter columns that the marts need."""
    originals = extract.staged("encounters")
    latest_revisions = get_latest_revisions(revisions)
    hot_keys = HotKeys.find(originals, "encounter_id")
    unrevised = hot_keys.join(originals, latest_revisions, "encounter_id", "left_anti")
    merged = union_all([unrevised, latest_revisions.filter(~col(DELETED))]).select(
        *ANALYSED_COLUMNS
    )
    # Materialize as Parquet because analyses repeatedly scan a few encounter columns.
    materialized = TableFolder.temporary(merged.sparkSession, "revised").add(
        "encounters", merged
    )
    return extract.replacing(encounters=materialized)


def split_by_time(revisions: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split revisions into batches covering equal-width ``revised_at`` ranges, oldest first."""
    epoch_seconds = expr("double(bigint(revised_at - TIMESTAMP_NTZ '1970-01-01'))")
    min_seconds, max_seconds = revisions.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return []
    batch_number = width_bucket(
        epoch_seconds, lit(min_seconds), lit(max_seconds + 1), num_batches
    )
    return [revisions.filter(batch_number == i) for i in range(1, num_batches + 1)]


class EncounterStore:
    """A file-backed store for the current version of every encounter.

    The bucket count, ``buckets``, is fixed when the folder is first used. Versions older than the
    last ``keep_snapshots`` snapshots expire, and the store deletes those that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = DEFAULT_BUCKETS,
        keep_snapshots: int | None = KEEP_SNAPSHOTS,
    ) -> None:
        self._buckets = Buckets("encounter_id", buckets).fixed_in(spark, folder)
        self.table = KeyedTable(
            spark,
            folder,
            _KEY,
            _PRECEDENCE,
            buckets=self._buckets,
            keep_snapshots=keep_snapshots,
        )

    def initialize(self, extract: Extract) -> None:
        """Write the extract's deduplicated encounters as the initial snapshot, unless it exists."""
        originals = extract.encounters().selectExpr(
            "*",
            "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
            "bigint(NULL) AS revision_id",
            f"false AS {DELETED}",
        )
        self.table.store_snapshot(0, originals)

    def apply(self, revisions: DataFrame) -> None:
        """Upsert a batch of revisions. Only the batch is read and written."""
        version = self.table.version
        if version is None:
            raise RuntimeError(
                "Initialize the encounter store before applying revisions"
            )
        self.table.upsert(version + 1, get_latest_revisions(revisions))

    def read(self) -> DataFrame:
        """Return one row per encounter, with its ``revision_id`` if it was ever revised."""
        return self.table.read().drop("revised_at")

    def revised_between(self, old_version: int, new_version: int) -> list[DataFrame]:
        """Return the before and after rows of the encounters revised between two versions.

        Only the affected buckets are read.
        """
        revised_keys = self.table.changes(old_version, new_version).select(*_KEY)
        affected_buckets = self._buckets.touched_by(revised_keys)
        snapshots = (
            self.table.read(v, affected_buckets).select(*ANALYSED_COLUMNS)
            for v in (old_version, new_version)
        )
        return [df.join(revised_keys, _KEY, "left_semi") for df in snapshots]
