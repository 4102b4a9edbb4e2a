"""Read input tables and write intermediate results to shared storage to survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.sources import files
from wardmetrics.sources.scratch import scratch_folder, scoped_scratch_folder

SMALL_TABLE_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, repartitioning across all cores if too small for Spark to split."""
    rows = spark.read.parquet(path)
    if files.size(spark, path) < SMALL_TABLE_BYTES:
        return rows.repartition(spark.sparkContext.defaultParallelism)
    return rows


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    """Write to Parquet and read back, cleaning up the shuffle files that are no longer needed."""
    spark, path = rows.sparkSession, f"{folder}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table that lasts for the lifetime of the application.

    Unlike a checkpoint, the table is compressed and has a known size. Spark therefore broadcasts
    it in a join only if it is under the session's broadcast threshold, and otherwise shuffles it,
    splitting partitions skewed by hot keys.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "corpus"))


def stored_large(rows: DataFrame) -> DataFrame:
    """Materialize a table that scales with the corpus, with a merge hint to avoid a broadcast."""
    return materialize(rows).hint("merge")


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large temporary table that is deleted when the context exits."""
    with scoped_scratch_folder(rows.sparkSession, "corpus") as folder:
        yield _write_and_reload(rows, folder)
