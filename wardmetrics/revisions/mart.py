"""Incrementally maintained readmission mart that matches a full rebuild from the encounter store.

A mart row depends only on its patient's records and the extract end time. A refresh therefore
recomputes only patients with a revised hospital encounter, or with a stay whose follow-up becomes
complete or incomplete when the extract end changes. The mart and all its inputs are bucketed, so
a refresh reads only the buckets for the affected patients.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from wardmetrics.concurrency import map_concurrently
from wardmetrics.operators.frames import cached, union_all
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.readmissions.history import chronic_onsets
from wardmetrics.readmissions.mart import assemble_mart, follow_up_differs
from wardmetrics.readmissions.stays import (
    admissions,
    classify_stays,
    planned_procedure_encounters,
    with_next_admission,
)
from wardmetrics.revisions.encounters import (
    ANALYSED_COLUMNS,
    KEEP_SNAPSHOTS,
    EncounterStore,
)
from wardmetrics.rules import DEFAULT_RULES, EMERGENCY, INPATIENT, Rules
from wardmetrics.sources.buckets import BUCKET, DEFAULT_BUCKETS, Buckets
from wardmetrics.sources.incremental import DELETED, BatchLog, KeyedTable
from wardmetrics.sources.scratch import releasing_checkpoints
from wardmetrics.staging.extract import Extract
from wardmetrics.staging.period import Period, timestamp_ntz_literal

# The key includes patient_id because reassigning an encounter moves it between patient buckets.
_KEY = ["encounter_id", "patient_id"]


class MartStore:
    """Readmission mart persisted in a folder, versioned by the encounter version it reflects.

    See ``EncounterStore`` for ``buckets`` and ``keep_snapshots``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        buckets: int = DEFAULT_BUCKETS,
        keep_snapshots: int | None = KEEP_SNAPSHOTS,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._by_patient = Buckets("patient_id", buckets).fixed_in(spark, folder)
        self._by_encounter = Buckets("encounter_id", self._by_patient.count)
        self.table, self._visits = (
            KeyedTable(
                spark,
                path,
                _KEY,
                buckets=self._by_patient,
                keep_snapshots=keep_snapshots,
            )
            for path in (f"{folder}/rows", f"{folder}/hospital_visits")
        )
        self._ends = BatchLog(spark, f"{folder}/extract_end", "ended_at timestamp_ntz")

    def refresh(self, extract: Extract, encounter_store: EncounterStore) -> None:
        """Build or incrementally update the mart. An interrupted refresh is safe to retry.

        ``extract`` supplies the remaining, static tables, which are copied on the first call.
        """
        mart_version = self.table.version
        target_version = encounter_store.table.version
        if mart_version == target_version:
            return
        self._follow(encounter_store, target_version)
        with releasing_checkpoints():
            if mart_version is None or not self._visits.keeps(mart_version):
                with cached(
                    _distinct_patient_ids(self._visits.read(target_version))
                ) as patients:
                    _, recomputed_df = self._recompute(
                        patients, extract, target_version
                    )
                    self.table.store_snapshot(
                        target_version, recomputed_df.withColumn(DELETED, lit(False))
                    )
            else:
                with cached(
                    self._touched_patients(mart_version, target_version)
                ) as patients:
                    hot_keys, recomputed_df = self._recompute(
                        patients, extract, target_version
                    )
                    pruned_df = self.table.read(
                        mart_version, self._by_patient.touched_by(patients)
                    )
                    existing_df = hot_keys.join(
                        pruned_df, patients, "patient_id", "left_semi"
                    )
                    self.table.upsert(
                        target_version, _compute_changeset(existing_df, recomputed_df)
                    )
        self._ends.retire(target_version)

    def read(self) -> DataFrame:
        """Read the latest version of the mart."""
        return self.table.read()

    def _follow(self, encounter_store: EncounterStore, new_version: int) -> None:
        """Sync the stored extract end, then the hospital visits, to ``new_version``."""
        old_version = self._visits.version
        if old_version == new_version:
            return
        if old_version is not None and encounter_store.table.keeps(old_version):
            before_df, after_df = encounter_store.revised_between(
                old_version, new_version
            )
            with cached(before_df), cached(after_df):
                before_end = Period.of(before_df).end
                after_end = Period.of(after_df).end
                end = max(
                    filter(None, [self._end_at(old_version), after_end]), default=None
                )
                if end == before_end and end != after_end:
                    # The latest end time was moved back or removed, so rescan for the new maximum.
                    end = Period.of(encounter_store.table.read(new_version)).end
                self._store_end(new_version, end)
                self._visits.upsert(
                    new_version,
                    _compute_changeset(
                        _filter_hospital_encounters(before_df),
                        _filter_hospital_encounters(after_df),
                    ),
                )
            return
        encounters_df = encounter_store.table.read(new_version)
        self._store_end(new_version, Period.of(encounters_df).end)
        visits_df = _filter_hospital_encounters(encounters_df)
        if old_version is None:
            self._visits.store_snapshot(
                new_version, visits_df.withColumn(DELETED, lit(False))
            )
        else:
            self._visits.upsert(
                new_version,
                _compute_changeset(self._visits.read(old_version), visits_df),
            )

    def _store_end(self, version: int, end: datetime | None) -> None:
        end_df = self._spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(end).alias("ended_at")
        )
        self._ends.append(version, end_df)

    def _end_at(self, version: int) -> datetime | None:
        return self._ends.read_numbered([version]).first().ended_at

    def _touched_patients(self, old_version: int, new_version: int) -> DataFrame:
        """Return patients whose visits or follow-up completeness differ between two versions."""
        affected_dfs = [self._visits.changes(old_version, new_version)]
        old_end = self._end_at(old_version)
        new_end = self._end_at(new_version)
        if old_end != new_end:
            window_days = self._rules.readmission_window_days
            affected_dfs.append(
                self._visits.read(new_version)
                .filter(col("encounter_class") == INPATIENT)
                .withColumnRenamed("ended_at", "discharged_at")
                .filter(
                    follow_up_differs(
                        timestamp_ntz_literal(old_end),
                        timestamp_ntz_literal(new_end),
                        window_days,
                    )
                )
            )
        return _distinct_patient_ids(union_all(affected_dfs))

    def _fixed_tables(self, extract: Extract) -> list[DataFrame]:
        """Read bucketed patients, medications, onsets and planned encounters, written on first use."""
        demographics_df = extract.patients()
        medications_df = extract.staged("medications")
        tables = {
            "patients": demographics_df.select(
                "patient_id", "gender", "birth_date", "death_date"
            ),
            "medications": medications_df.select(
                "patient_id", "started_at", "stopped_at"
            ),
            "onsets": chronic_onsets(extract),
            "planned": planned_procedure_encounters(extract),
        }

        def materialize_table(name: str) -> DataFrame:
            buckets = self._by_encounter if name == "planned" else self._by_patient
            log = BatchLog(self._spark, f"{self._folder}/{name}", buckets=buckets)
            log.append(0, tables[name])
            return log.read()

        return map_concurrently(materialize_table, tables)

    def _recompute(
        self, patients: DataFrame, extract: Extract, version: int
    ) -> tuple[HotKeys, DataFrame]:
        """Return the hot patient keys and the recomputed mart rows for all given patients."""
        demographics_df, medications_df, onsets_df, planned_df = self._fixed_tables(
            extract
        )
        bucket_filter = self._by_patient.touched_by(patients)
        visits_df = self._visits.read(version, bucket_filter)
        hot_keys = HotKeys.find(
            union_all([visits_df, medications_df.filter(bucket_filter)]), "patient_id"
        )

        def filter_to_patients(df: DataFrame) -> DataFrame:
            return hot_keys.join(df.drop(BUCKET), patients, "patient_id", "left_semi")

        filtered_extract = extract.replacing(
            Period((), self._end_at(version)),
            hot_keys,
            encounters=filter_to_patients(visits_df),
            patients=filter_to_patients(demographics_df.filter(bucket_filter)),
            medications=filter_to_patients(medications_df.filter(bucket_filter)),
        )
        stays_df = admissions(filtered_extract)
        planned_df = planned_df.filter(self._by_encounter.touched_by(stays_df)).drop(
            BUCKET
        )
        stays_df = with_next_admission(
            classify_stays(stays_df, planned_df, extract.code_lists, self._rules),
            hot_keys,
        )
        return hot_keys, assemble_mart(
            stays_df,
            filter_to_patients(onsets_df.filter(bucket_filter)),
            filtered_extract,
            self._rules,
        )


def _filter_hospital_encounters(encounters_df: DataFrame) -> DataFrame:
    """Keep inpatient and emergency encounters with a patient ID, the only ones the mart uses."""
    is_eligible = col("encounter_class").isin(INPATIENT, EMERGENCY) & isnotnull(
        "patient_id"
    )
    return encounters_df.filter(is_eligible).select(*ANALYSED_COLUMNS)


def _distinct_patient_ids(visits_df: DataFrame) -> DataFrame:
    return visits_df.select("patient_id").distinct()


def _compute_changeset(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return inserted and updated rows, plus a tombstone for each deleted row."""
    values_expr = (
        f"struct({', '.join(name for name in new_df.columns if name not in _KEY)})"
    )
    return (
        old_df.selectExpr(*_KEY, f"{values_expr} AS was")
        .join(new_df.selectExpr(*_KEY, f"{values_expr} AS now"), _KEY, "full")
        .filter("was IS DISTINCT FROM now")
        .selectExpr(*_KEY, "now.*", f"now IS NULL AS {DELETED}")
    )
