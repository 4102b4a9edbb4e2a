"""Streaming jobs over raw encounters: running ED utilization and data quality checks."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, year
from pyspark.sql.streaming import DataStreamWriter

from wardmetrics.measures.yearly import rate_per_1000
from wardmetrics.operators.frames import explode_named_values
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.rules import DEFAULT_RULES, EMERGENCY, ENCOUNTER_CLASSES, Rules
from wardmetrics.sources.buckets import DEFAULT_BUCKETS, BucketedLookup, Buckets
from wardmetrics.staging.extract import Extract
from wardmetrics.staging.layouts import ENCOUNTERS
from wardmetrics.streaming.jobs import StreamJob, build_upsert_writer

# Number of salt buckets each patient-year's encounters are spread over before deduplication.
PATIENT_SALT_BUCKETS = 256


class EdUtilizationJob(StreamJob):
    """Maintains yearly ED visits per 1,000 active patients, including the year in progress."""

    input_schema = ENCOUNTERS.raw_schema

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self._rules = rules
        self._figures = self._table(
            "yearly",
            key=["measurement_year"],
            schema="measurement_year int, numerator bigint, denominator bigint, rate double",
        )

    def read(self) -> DataFrame:
        """Return the stored numerator, denominator and rate for each year."""
        return self._figures.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        id_columns = {
            "numerator": col("encounter_id"),
            "denominator": col("patient_id"),
        }
        dedup_keys = ["measurement_year", "counts_in", "id"]
        # Keep each ID's first occurrence. Salting the first pass avoids skew from hot patient IDs.
        new_ids_df = (
            ENCOUNTERS.stage(stream_df)
            .withColumn("measurement_year", year("started_at"))
            .filter(col("measurement_year") >= self._rules.first_measurement_year)
            .select("*", explode_named_values(id_columns, "counts_in", "id"))
            .filter(
                (col("counts_in") == "denominator")
                | (col("encounter_class") == EMERGENCY)
            )
            .select(
                *dedup_keys,
                pmod(F.hash("encounter_id"), lit(PATIENT_SALT_BUCKETS)).alias("salt")
            )
            .dropDuplicates()
            .dropDuplicates(dedup_keys)
        )
        return build_upsert_writer(new_ids_df, self._figures, self._raised_figures)

    def _raised_figures(self, new_ids_df: DataFrame) -> DataFrame:
        count_columns = ("numerator", "denominator")
        increments_df = new_ids_df.select(
            "measurement_year",
            *((col("counts_in") == c).cast("long").alias(c) for c in count_columns)
        )
        return (
            increments_df.unionByName(self.read().drop("rate"))
            .groupBy("measurement_year")
            .agg(*(F.sum(c).alias(c) for c in count_columns))
            .withColumn("rate", rate_per_1000())
        )


class EncounterChecksJob(StreamJob):
    """Tracks encounters with a duplicate ID, a null or unknown patient, or an unknown class."""

    input_schema = ENCOUNTERS.raw_schema

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extract: Extract,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self._extract = extract
        self._by_patient = Buckets("patient_id", buckets)
        self._offenders = self._table(
            "offenders",
            key=["encounter_id", "problem"],
            schema="encounter_id string, problem string, occurrences bigint",
        )

    def read(self) -> DataFrame:
        """Return one row per encounter and failed check, with the encounter ID's row count."""
        return self._offenders.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Rows sharing an ID are duplicates, so the other two grouping keys only retain columns.
        counts_df = (
            ENCOUNTERS.stage(stream_df)
            .groupBy("encounter_id", "patient_id", "encounter_class")
            .agg(count("*").alias("occurrences"))
        )
        return build_upsert_writer(counts_df, self._offenders, self._problems)

    @cached_property
    def _patients(self) -> BucketedLookup:
        patient_ids_df = (
            self._extract.staged("patients").select("patient_id").distinct()
        )
        return BucketedLookup(patient_ids_df, self._by_patient)

    def _problems(self, counts_df: DataFrame) -> DataFrame:
        failure_conditions = {
            "repeated_id": col("occurrences") > 1,
            "null_patient": col("patient_id").isNull(),
            "unknown_patient": col("patient_id").isNotNull() & col("is_known").isNull(),
            "unknown_class": ~col("encounter_class").isin(*ENCOUNTER_CLASSES),
        }
        patient_ids_df = counts_df.select("patient_id").distinct()
        known_ids_df = self._patients.near(counts_df).join(
            patient_ids_df, "patient_id", "left_semi"
        )
        known_ids_df = known_ids_df.withColumn("is_known", lit(True))
        return (
            HotKeys.find(counts_df, "patient_id")
            .join(counts_df, known_ids_df, "patient_id", "left", "encounter_id")
            .select(
                "encounter_id",
                explode_named_values(failure_conditions, "problem", "applies"),
                "occurrences",
            )
            .filter("applies")
            .drop("applies")
        )
