"""Streaming jobs over raw observations: the typed staging table and the latest-reading tables.

The latest-reading jobs reuse the batch transformations, so they converge to the batch results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year
from pyspark.sql.streaming import DataStreamWriter

from wardmetrics.measures.population import PATIENT_YEAR
from wardmetrics.measures.readings import (
    latest_complete_pair,
    latest_hba1c,
    paired_bp_readings,
)
from wardmetrics.operators.frames import literal_table
from wardmetrics.sources.incremental import KeyedTable
from wardmetrics.staging.extract import Extract
from wardmetrics.staging.layouts import OBSERVATIONS
from wardmetrics.streaming.jobs import StreamJob, build_upsert_writer


class ObservationStagingJob(StreamJob):
    """Casts observations to the staged schema and appends each exactly once to a Parquet table."""

    input_schema = OBSERVATIONS.raw_schema

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        staged_df = OBSERVATIONS.stage(stream_df)
        return staged_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def read(self) -> DataFrame:
        """Return the staged observations written so far."""
        staged_schema = OBSERVATIONS.stage(
            literal_table(self.spark, [], self.input_schema)
        ).schema
        return self.spark.read.schema(staged_schema).parquet(f"{self.folder}/table")

    def summary(self) -> DataFrame:
        """Return the row count and the numeric value count, min and max per LOINC code and year."""
        return (
            self.read()
            .groupBy("loinc_code", year("observed_at").alias("observed_year"))
            .agg(
                count("*").alias("row_count"),
                count("value_numeric").alias("valued_rows"),
                F.min("value_numeric").alias("min_value"),
                F.max("value_numeric").alias("max_value"),
            )
        )


class _LatestReadingJob(StreamJob):
    """Maintains the latest reading per patient and year, breaking ties by the highest value."""

    input_schema = OBSERVATIONS.raw_schema
    values: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._register = KeyedTable(
            spark,
            f"{folder}/register",
            key=PATIENT_YEAR,
            precedence=["observed_at", *self.values],
            schema="patient_id string, measurement_year int, observed_at timestamp_ntz, "
            + ", ".join(f"{name} double" for name in self.values),
            keep_snapshots=self.keep_snapshots,
        )

    def read(self) -> DataFrame:
        """Return the latest stored reading for each patient and year."""
        return self._register.read()


class LatestHba1cJob(_LatestReadingJob):
    """Maintains the latest numeric HbA1c per patient and year. The output table is its only state."""

    values = ("a1c",)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._register.upsert(
            batch_id, latest_hba1c(Extract({"raw_observations": batch_df}))
        )


class LatestBloodPressureJob(_LatestReadingJob):
    """Maintains the latest complete blood pressure reading per patient and year.

    A reading is written only after both its systolic and diastolic values have arrived.
    """

    values = ("systolic", "diastolic")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        pairs_df = paired_bp_readings(Extract({"raw_observations": stream_df}))
        return build_upsert_writer(pairs_df, self._register, latest_complete_pair)
