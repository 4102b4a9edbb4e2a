"""Helpers for comparing results and building small extracts. All test records are synthetic."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wardmetrics import Extract
from wardmetrics.definitions import load_definition
from wardmetrics.staging.layouts import TABLE_SPECS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

CODE_LISTS = [
    {"list_name": "chronic_condition", "code": "dm", "category": "diabetes"},
    {"list_name": "chronic_condition", "code": "htn", "category": "hypertension"},
    {"list_name": "chronic_condition", "code": "lung", "category": "copd"},
    {"list_name": "planned_admission", "code": "Booked", "category": "booked"},
    {"list_name": "planned_procedure", "code": "chemo", "category": "cancer"},
    {"list_name": "planned_procedure", "code": "dialysis", "category": "kidney"},
]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's ``stages`` and ``rows_read`` metrics, populated on exit."""
    tag, metrics = uuid.uuid4().hex, Counter()
    spark.sparkContext.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(tag)
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        if tracker.getStageInfo(stage_id).isDefined():
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                stages=int(stage.numCompleteTasks() > 0), rows_read=stage.inputRecords()
            )


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection.sql(sql)


def _sort_key(row: Sequence[Any]) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(map(tuple, actual), map(tuple, expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of the library's SQL definition ``name``."""
    assert_matches_sql(df, load_definition(name), data_dir)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_string_table(
    columns: Sequence[str], rows: Iterable[Mapping[str, Any]]
) -> pa.Table:
    """Build an Arrow table of string columns, filling missing values with null."""
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, pa.string()) for name in columns])
    )


def make_raw_tables(
    code_lists: Sequence[Mapping] = CODE_LISTS, **rows: Sequence[Mapping]
) -> dict:
    """Build the six raw clinical tables from rows keyed by table name, plus the code lists."""
    tables = {
        "code_lists": make_string_table(["list_name", "code", "category"], code_lists)
    }
    for name, spec in TABLE_SPECS.items():
        columns = [field.source for field in spec.fields] + (
            ["type"] if spec.only else []
        )
        tables[f"raw_{name}"] = make_string_table(columns, rows.get(name, []))
    return tables


def make_extract(spark: SparkSession, **rows: Sequence[Mapping]) -> Extract:
    """Build an in-memory extract; see ``make_raw_tables``."""
    return Extract(
        {name: spark.createDataFrame(t) for name, t in make_raw_tables(**rows).items()}
    )


def patient(name: str, born: str | None = "1960-06-15", **other: Any) -> dict:
    return {"id": name, "birthdate": born, "gender": "F", **other}


def make_stay(
    name: str, patient_id: str | None, start: str | None, stop: str | None, **other: Any
) -> dict:
    timestamps = {"start": start, "stop": stop}
    return {
        "id": name,
        "patient": patient_id,
        "encounterclass": "inpatient",
        **timestamps,
        **other,
    }


def make_visit(
    name: str,
    patient_id: str | None,
    timestamp: str | None,
    encounter_class: str = "wellness",
) -> dict:
    return make_stay(
        name, patient_id, timestamp, timestamp, encounterclass=encounter_class
    )


def result(
    patient_id: str | None, timestamp: str | None, code: str, value: str | None
) -> dict:
    return {
        "patient": patient_id,
        "date": timestamp,
        "code": code,
        "value": value,
        "type": "numeric",
    }


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict from each unique key to its value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
