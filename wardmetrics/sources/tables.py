"""Read and write named Parquet tables in a folder."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.sources import files
from wardmetrics.sources.scratch import scratch_folder


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table with a ``_SUCCESS`` marker to a new path and read it back."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the ``_SUCCESS`` marker of a completed ``write_table`` call."""
    return files.exists(spark, f"{path}/_SUCCESS")


class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet``, each opened lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> Self:
        """Create an empty table folder in scratch storage."""
        return cls(spark, scratch_folder(spark, purpose))

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and read it back. The name must not already be in use."""
        self._opened[name] = write_table(df, self.path(name))
        return self._opened[name]
