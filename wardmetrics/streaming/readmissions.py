"""Incrementally update index stays and their readmission flags from out-of-order encounters."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import DataStreamWriter

from wardmetrics.concurrency import run_concurrently
from wardmetrics.functions.times import days
from wardmetrics.operators.frames import cached
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.readmissions import mart
from wardmetrics.readmissions.stays import (
    TIMING_COLUMNS,
    admissions,
    classify_stays,
    is_unplanned_acute,
    planned_procedure_encounters,
    with_next_admission,
)
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.sources.buckets import DEFAULT_BUCKETS, BucketedLookup, Buckets
from wardmetrics.sources.incremental import BatchLog
from wardmetrics.sources.scratch import releasing_checkpoints
from wardmetrics.staging.extract import Extract
from wardmetrics.staging.layouts import ENCOUNTERS
from wardmetrics.staging.period import timestamp_ntz_literal
from wardmetrics.streaming.jobs import StreamJob


class ReadmissionsJob(StreamJob):
    """Maintains the flagged index stays. Patients, procedures and code lists come from ``extract``.

    Each micro-batch upserts its unplanned acute stays and advances the extract end. Flags are then
    recomputed for patients with a new stay, or with a stay whose follow-up window has just become
    complete. Stays, patients and planned encounters are bucketed, and only the affected buckets
    are read. The number of ``buckets`` cannot change after the first run.
    """

    input_schema = ENCOUNTERS.raw_schema

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extract: Extract,
        rules: Rules = DEFAULT_RULES,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self._extract = extract
        self._rules = rules
        self._by_patient = Buckets("patient_id", buckets).fixed_in(spark, folder)
        self._stays = self._table(
            "unplanned_stays", ["encounter_id"], None, self._by_patient
        )
        self._ends = BatchLog(spark, f"{folder}/extract_end", "ended_at timestamp_ntz")
        self._index_stays = self._table(
            "index_stays",
            key=["encounter_id"],
            schema="encounter_id string, patient_id string, discharged_at timestamp_ntz, "
            f"{mart.READMITTED} boolean",
        )

    def read(self) -> DataFrame:
        """Return the stored index stays with their readmission flags."""
        return self._index_stays.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take_in)

    @cached_property
    def _planned_encounters(self) -> BucketedLookup:
        encounter_buckets = Buckets("encounter_id", self._by_patient.count)
        return BucketedLookup(
            planned_procedure_encounters(self._extract), encounter_buckets
        )

    @cached_property
    def _patients(self) -> BucketedLookup:
        return BucketedLookup(self._extract.patients(), self._by_patient)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_extract = Extract({"raw_encounters": batch_df})
        old_end = self._end_after(batch_id - 1)
        end_df = batch_extract.staged("encounters").agg(
            greatest(F.max("ended_at"), timestamp_ntz_literal(old_end))
        )
        run_concurrently(
            lambda: self._stays.upsert(batch_id, self._unplanned_stays(batch_extract)),
            lambda: self._ends.append(batch_id, end_df.toDF("ended_at")),
            lambda: self._patients,
        )
        new_end = self._end_after(batch_id)

        affected_stays_df = self._stays.changes(batch_id - 1, batch_id)
        if new_end != old_end:
            completed_follow_up_df = self._stays.read(
                batch_id, self._completed(old_end, new_end)
            )
            affected_stays_df = affected_stays_df.unionByName(completed_follow_up_df)
        with releasing_checkpoints(), cached(
            affected_stays_df.select("patient_id").distinct()
        ) as patients:
            stays_df = self._stays.read(batch_id, self._by_patient.touched_by(patients))
            self._index_stays.upsert(
                batch_id,
                self._judge(stays_df, patients, timestamp_ntz_literal(new_end)),
            )
        self._ends.retire(batch_id - 1)

    def _unplanned_stays(self, batch_extract: Extract) -> DataFrame:
        stays_df = admissions(batch_extract)
        planned_df = self._planned_encounters.near(stays_df)
        return (
            classify_stays(stays_df, planned_df, self._extract.code_lists, self._rules)
            .filter(is_unplanned_acute())
            .select(*TIMING_COLUMNS)
        )

    def _end_after(self, batch_id: int) -> datetime | None:
        return (
            self._ends.read_numbered([batch_id]).first()[0] if batch_id >= 0 else None
        )

    def _completed(self, old_end: datetime | None, new_end: datetime) -> Column:
        """Build a predicate for stays whose follow-up window ends in ``(old_end, new_end]``.

        Expressed as a range on ``discharged_at`` to allow Parquet predicate pushdown.
        """
        discharged_at = col("discharged_at")
        window = days(self._rules.readmission_window_days)
        is_complete = discharged_at <= timestamp_ntz_literal(new_end) - window
        return (
            is_complete & (discharged_at > timestamp_ntz_literal(old_end) - window)
            if old_end
            else is_complete
        )

    def _judge(
        self, stays_df: DataFrame, patients: DataFrame, extract_end: Column
    ) -> DataFrame:
        """Compute index stays and readmission flags for the given patients."""
        window_days = self._rules.readmission_window_days
        hot_keys = HotKeys.find(stays_df, "patient_id")
        patient_stays_df = hot_keys.join(
            stays_df, patients, "patient_id", "left_semi", "encounter_id"
        )
        patient_details_df = self._patients.near(patients).join(
            patients, "patient_id", "left_semi"
        )
        return (
            mart.live_discharges(
                with_next_admission(patient_stays_df, hot_keys),
                patient_details_df,
                hot_keys,
            )
            .filter(mart.has_complete_follow_up(extract_end, window_days))
            .withColumn(mart.READMITTED, mart.is_readmitted(window_days))
            .select("encounter_id", "patient_id", "discharged_at", mart.READMITTED)
        )
