"""Hash-partition tables by key so that small lookups avoid a full scan."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wardmetrics.sources import files
from wardmetrics.sources.scratch import scratch_folder
from wardmetrics.sources.tables import write_table

BUCKET = "_bucket"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing spec for ``column``. Pruning helps when a batch has fewer keys than buckets."""

    column: str
    count: int = DEFAULT_BUCKETS

    def fixed_in(self, spark: SparkSession, folder: str) -> "Buckets":
        """Return a spec with the folder's persisted bucket count, saving this count if absent."""
        path = f"{folder}/buckets.json"
        if not files.exists(spark, path):
            files.publish_json(spark, path, self.count)
        return Buckets(self.column, files.read_json(spark, path))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``BUCKET`` column and rebalance by it, splitting oversized partitions."""
        return df.withColumn(BUCKET, self._number()).hint("rebalance", BUCKET)

    def touched_by(self, keys_df: DataFrame) -> Column:
        """Build a partition filter for the buckets containing the keys in ``keys_df``."""
        bucket_rows = keys_df.select(self._number()).distinct().collect()
        return col(BUCKET).isin(sorted(bucket_id for (bucket_id,) in bucket_rows))

    def _number(self) -> Column:
        return pmod(xxhash64(self.column), lit(self.count)).cast("int")


class BucketedLookup:
    """A static lookup table, written once to scratch storage and read in every micro-batch."""

    def __init__(self, df: DataFrame, buckets: Buckets) -> None:
        folder = scratch_folder(df.sparkSession, "lookup")
        self._buckets = buckets
        self._rows = write_table(buckets.assign(df), f"{folder}/rows", BUCKET)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return all lookup rows that share a bucket with any key in ``keys_df``."""
        return self._rows.filter(self._buckets.touched_by(keys_df)).drop(BUCKET)
