"""Continuously ingest CSV files delivered by sites, tracking rejected files separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import DataStreamWriter

from wardmetrics.deliveries.reading import (
    DELIVERED_LAYOUTS,
    STATUS_OK,
    extract_file_records,
    get_file_statuses,
    parse_files,
)
from wardmetrics.operators.frames import cached, literal_table, row_counts
from wardmetrics.sources.incremental import BatchLog
from wardmetrics.streaming.jobs import StreamJob

_FILE_LOG_TABLE = "files"


def _build_output_tables(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to append to each table. The file log goes last, as the commit marker."""
    records_by_table = {
        spec.table: extract_file_records(parsed_df, spec) for spec in DELIVERED_LAYOUTS
    }
    return records_by_table | {
        _FILE_LOG_TABLE: get_file_statuses(parsed_df, "organization", "delivered_at")
    }


class FileIngestionJob(StreamJob):
    """Logs the status of every file and appends the records of valid files as raw strings."""

    input_schema = (
        "file_id bigint, organization string, source_table string, "
        "delivered_at timestamp_ntz, content string"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        empty_df = parse_files(literal_table(spark, [], self.input_schema))
        self._logs = {
            name: BatchLog(spark, f"{folder}/{name}", df.schema)
            for name, df in _build_output_tables(empty_df).items()
        }

    def read(self) -> DataFrame:
        """Read the log of all processed files and their statuses."""
        return self._logs[_FILE_LOG_TABLE].read()

    def records(self, table: str) -> DataFrame:
        """Read the ingested records for ``encounters`` or ``procedures``."""
        return self._logs[table].read()

    def summary(self) -> DataFrame:
        """Return the file count, record count and last delivery per source table and status."""
        tables = {spec.table: self.records(spec.table) for spec in DELIVERED_LAYOUTS}
        record_counts_df = row_counts(tables, "source_table").withColumn(
            "status", lit(STATUS_OK)
        )
        return (
            self.read()
            .groupBy("source_table", "status")
            .agg(
                count("*").alias("file_count"),
                F.max("delivered_at").alias("last_delivered_at"),
            )
            .join(record_counts_df, ["source_table", "status"], "left")
            .withColumn("stored_records", coalesce("row_count", lit(0)))
            .select(
                "source_table",
                "status",
                "file_count",
                "stored_records",
                "last_delivered_at",
            )
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce to avoid small files: Spark does not merge small partitions of cached data.
        num_partitions = self.spark.sparkContext.defaultParallelism
        with cached(parse_files(batch_df).coalesce(num_partitions)) as parsed_df:
            for name, df in _build_output_tables(parsed_df).items():
                self._logs[name].append(batch_id, df)
