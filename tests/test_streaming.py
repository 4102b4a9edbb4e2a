"""Test that streaming jobs match batch results after out-of-order data, a restart and a replay."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_definition,
    collect_by_key,
    make_extract,
    patient,
    make_raw_tables,
    result,
    make_stay,
    make_visit,
)
from wardmetrics import Extract
from wardmetrics.rules import DIASTOLIC, SYSTOLIC
from wardmetrics.streaming.deliveries import FileIngestionJob
from wardmetrics.streaming.encounters import EdUtilizationJob, EncounterChecksJob
from wardmetrics.streaming.observations import (
    LatestBloodPressureJob,
    LatestHba1cJob,
    ObservationStagingJob,
)
from wardmetrics.streaming.readmissions import ReadmissionsJob


class StreamingJobHarness:
    """Writes files to a landing directory and runs a new job instance on the available data."""

    def __init__(self, spark, folder, job_factory):
        self._make_job = partial(job_factory, spark, str(folder / "job"))
        self._commits = folder / "job" / "checkpoint" / "commits"
        self._landing = folder / "landing"
        self._landing.mkdir()

    def run(self, *batches):
        for table in batches:
            pq.write_table(
                table, self._landing / f"{len(list(self._landing.iterdir()))}.parquet"
            )
        job = self._make_job()
        self.query = job.start(job.arrivals(str(self._landing), files_per_batch=1))
        self.query.awaitTermination()
        return job

    def run_with_a_crash(self, path):
        """Stream a table in random order as three micro-batches, replaying the second."""
        table = pq.read_table(path)
        indices = random.Random(4).sample(range(len(table)), len(table))
        first, second, third = (table.take(indices[start::3]) for start in range(3))
        self.run(first, second)
        # Delete the commit log entry to simulate a crash just after the batch was written.
        for name in ("1", ".1.crc"):
            (self._commits / name).unlink()
        return self.run(third)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (LatestHba1cJob, "raw_observations", "latest_hba1c"),
        (LatestBloodPressureJob, "raw_observations", "latest_bp"),
        (EdUtilizationJob, "raw_encounters", "running_ed_utilization"),
    ],
)
def test_running_aggregates_match_batch_results(
    spark, awkward_dir, tmp_path, job, table, expected
):
    harness = StreamingJobHarness(spark, tmp_path, job)
    completed_job = harness.run_with_a_crash(f"{awkward_dir}/{table}.parquet")
    assert_matches_definition(completed_job.read(), expected, awkward_dir)
    for state_operator in harness.query.lastProgress.stateOperators:
        assert any(
            metric.startswith("rocksdb") for metric in state_operator.customMetrics
        )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (EncounterChecksJob, "encounter_problems"),
        (ReadmissionsJob, "flagged_index_stays"),
    ],
)
def test_jobs_with_extract_lookups_match_batch_results(
    spark, awkward_dir, tmp_path, job, expected
):
    harness = StreamingJobHarness(
        spark, tmp_path, partial(job, extract=Extract.read(spark, awkward_dir))
    )
    completed_job = harness.run_with_a_crash(f"{awkward_dir}/raw_encounters.parquet")
    assert_matches_definition(completed_job.read(), expected, awkward_dir)


def test_observations_are_appended_exactly_once(spark, tiny_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ObservationStagingJob)
    completed_job = harness.run_with_a_crash(f"{tiny_dir}/raw_observations.parquet")
    assert_matches_definition(completed_job.read(), "stage_observations", tiny_dir)
    assert_matches_definition(completed_job.summary(), "observation_summary", tiny_dir)


def test_files_are_loaded_exactly_once(spark, data_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, FileIngestionJob)
    completed_job = harness.run_with_a_crash(f"{data_dir}/extract_files.parquet")
    assert_matches_definition(completed_job.summary(), "loaded_files", data_dir)


def test_blood_pressure_components_are_paired_across_restarts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LatestBloodPressureJob)

    def process_batch(*readings):
        rows = [
            result("p", f"2020-{day}T08:00:00Z", code, value)
            for day, code, value in readings
        ]
        latest_df = harness.run(
            make_raw_tables(observations=rows)["raw_observations"]
        ).read()
        return [
            (row.observed_at.month, row.systolic, row.diastolic)
            for row in latest_df.collect()
        ]

    assert process_batch(("06-01", SYSTOLIC, "130")) == []
    assert process_batch(("06-01", DIASTOLIC, "80"), ("09-01", DIASTOLIC, "99")) == [
        (6, 130, 80)
    ]
    earlier_pair = [("01-01", SYSTOLIC, "200"), ("01-01", DIASTOLIC, "120")]
    assert process_batch(*earlier_pair) == [(6, 130, 80)]
    assert process_batch(("06-01", SYSTOLIC, "135"), ("06-01", DIASTOLIC, "70")) == [
        (6, 135, 80)
    ]


def test_single_patient_batch_reads_only_matching_bucket(spark, tmp_path):
    patient_ids = [f"p{i}" for i in range(30)]
    extract = make_extract(
        spark, patients=[patient(patient_id) for patient_id in patient_ids]
    )
    harness = StreamingJobHarness(
        spark, tmp_path, partial(ReadmissionsJob, extract=extract)
    )
    initial_stays = [
        make_stay(patient_id, patient_id, "2020-01-01", "2020-01-03")
        for patient_id in patient_ids
    ]
    harness.run(
        make_raw_tables(
            encounters=[*initial_stays, make_visit("last", "p1", "2021-01-01")]
        )["raw_encounters"]
    )

    # Corrupt the other buckets so that reading any of them fails the job.
    bucket_files = list((tmp_path / "job" / "unplanned_stays").rglob("*.parquet"))
    other_files = [
        path
        for path in bucket_files
        if "p0" not in pq.ParquetFile(path).read()[0].to_pylist()
    ]
    assert len(other_files) == len(bucket_files) - 1 > 5
    for path in other_files:
        path.write_bytes(b"not parquet")
    late_tables = make_raw_tables(
        encounters=[make_stay("back", "p0", "2020-01-10", "2020-01-11")]
    )
    flags = collect_by_key(
        harness.run(late_tables["raw_encounters"]).read(),
        "encounter_id",
        "readmitted_30d",
    )
    assert flags == dict.fromkeys([*patient_ids, "back"], False) | {"p0": True}
