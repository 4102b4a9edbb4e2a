"""Quarantine rows that fail the staging checks so the remaining rows can pass a strict build."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from wardmetrics.concurrency import map_concurrently
from wardmetrics.operators.frames import union_all
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.plans.build import (
    BUILT_TABLES,
    MEASURES,
    READMISSIONS,
    Build,
    raise_on_check_failures,
)
from wardmetrics.plans.warehouse import ACCEPTED, QUARANTINE, Warehouse
from wardmetrics.quality.checks import COLUMN_CHECKS
from wardmetrics.readmissions.mart import READMITTED
from wardmetrics.rules import DEFAULT_RULES, ENCOUNTER_CLASSES, Rules
from wardmetrics.sources import files
from wardmetrics.sources.tables import TableFolder, write_table
from wardmetrics.staging.extract import Extract
from wardmetrics.staging.layouts import TABLE_SPECS

_NUMERATORS = {READMISSIONS.name: f"int({READMITTED})", MEASURES.name: "numerator"}
_KEPT_OUTCOME = "kept"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_OUTCOME_COUNT = 5

# Hot keys are first deduplicated within slices of this many consecutive rows.
ROWS_PER_SLICE = 10_000


def _checked_columns(table: str, kind: str) -> list[str]:
    """Return the table's staged columns that have a check of the given kind."""
    return [
        c.column
        for c in COLUMN_CHECKS
        if (c.relation, c.name) == (f"stage_{table}", kind)
    ]


def _first_failure_reason(table: str) -> Column:
    """Return a row's first failure reason, ignoring uniqueness checks, or null if it is valid."""
    reasons = [
        when(isnull(name), "null_value") for name in _checked_columns(table, "not_null")
    ]
    for name in _checked_columns(table, "relationship"):
        reasons.append(
            when(isnotnull(name) & isnull("is_kept_patient"), "unknown_patient")
        )
    for name in _checked_columns(table, "accepted_values"):
        reasons.append(when(~col(name).isin(*ENCOUNTER_CLASSES), "unknown_class"))
    return coalesce(*reasons, lit(None).cast("string"))


def _flag_duplicates(df: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Flag rows with no outcome as ``repeated_id``, except the first per key ordered by ``place``.

    To limit skew, flagged rows stay partitioned by slice, so only one row per slice of a hot key
    reaches the cross-slice comparison.
    """
    slice_id = expr(f"place DIV {ROWS_PER_SLICE}")
    flagged_slice_id = when(isnotnull("outcome"), slice_id)
    for salt in (slice_id, flagged_slice_id) if hot_keys else (flagged_slice_id,):
        row_num = row_number().over(
            Window.partitionBy(key, "outcome", salt).orderBy("place")
        )
        df = df.withColumn(
            "outcome", coalesce("outcome", when(row_num > 1, "repeated_id"))
        )
    return df


def _classify_raw_rows(
    extract: Extract, table: str, patients: DataFrame | None
) -> DataFrame:
    """Return the raw rows that staging reads, with all original columns plus ``outcome``."""
    row_id_expr = "monotonically_increasing_id() AS place"
    df = TABLE_SPECS[table].stage(
        extract.raw[f"raw_{table}"], "struct(*) AS raw", row_id_expr
    )
    if _checked_columns(table, "relationship"):
        accepted_patients_df = patients.select(
            "patient_id", lit(True).alias("is_kept_patient")
        )
        df = extract.hot_patients(table).join(
            df, accepted_patients_df, "patient_id", "left"
        )
    df = df.withColumn("outcome", _first_failure_reason(table))
    for key in _checked_columns(table, "unique"):
        df = _flag_duplicates(df, key, HotKeys.find(extract.staged(table), key))
    return df.select("raw.*", coalesce("outcome", lit(_KEPT_OUTCOME)).alias("outcome"))


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one writer open per outcome partition to avoid a sort."""
    previous_limit = spark.conf.get(_MAX_WRITERS_CONF)
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_WRITERS_CONF, max(int(previous_limit), _OUTCOME_COUNT + 1))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_limit)


def quarantine(raw: TableFolder, warehouse: Warehouse) -> None:
    """Split the six clinical tables into the accepted and quarantine layers.

    A quarantined row's ``outcome`` is the first that applies of ``null_value``, ``unknown_patient``
    (no accepted patient matches), ``unknown_class`` and ``repeated_id`` (all but one row per key).
    Both layers preserve the source values and overwrite any previous run's output. The raw tables
    are not modified.
    """
    spark, extract = warehouse.spark, Extract(raw)
    accepted_draft = warehouse[ACCEPTED].draft()
    quarantine_draft = warehouse[QUARANTINE].draft()

    def split_table(table: str, patients: DataFrame | None = None) -> DataFrame:
        """Write once, partitioned by outcome. The ``kept`` partition becomes the accepted table."""
        name = f"raw_{table}"
        is_kept = col("outcome") == _KEPT_OUTCOME
        with files.temporary_folder(
            spark, warehouse[ACCEPTED].folder, f"{name}.judged"
        ) as temp_dir:
            df = write_table(
                _classify_raw_rows(extract, table, patients),
                f"{temp_dir}/rows",
                "outcome",
            )
            quarantine_draft.write(name, df.filter(~is_kept))
            valid_df = df.filter(is_kept).drop("outcome")
            valid_path = f"{temp_dir}/rows/outcome={_KEPT_OUTCOME}"
            if files.exists(spark, valid_path):
                accepted_df = accepted_draft.adopt(name, valid_path, valid_df.schema)
            else:
                accepted_df = accepted_draft.write(name, valid_df)
        return TABLE_SPECS[table].stage(accepted_df)

    child_tables = [table for table in TABLE_SPECS if table != "patients"]
    with _concurrent_output_writers(spark):
        map_concurrently(
            partial(split_table, patients=split_table("patients")), child_tables
        )
    quarantine_draft.publish()
    accepted_draft.publish()


def quarantine_and_publish(
    raw: TableFolder,
    code_lists: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine invalid rows, run a strict build on the rest and count stored rows by outcome."""
    quarantine(raw, warehouse)
    build = Build(warehouse[ACCEPTED], code_lists, warehouse, rules, strict=True).run()
    raise_on_check_failures(build.failures)

    count_dfs = []
    for table in TABLE_SPECS:
        accepted_df = warehouse[ACCEPTED][f"raw_{table}"].select(
            lit(_KEPT_OUTCOME).alias("outcome")
        )
        outcomes_df = accepted_df.union(
            warehouse[QUARANTINE][f"raw_{table}"].select("outcome")
        )
        relation = lit(f"stage_{table}").alias("relation")
        count_dfs.append(
            outcomes_df.groupBy(relation, "outcome").agg(count("*").alias("row_count"))
        )
    for table in BUILT_TABLES:
        exprs = [
            f"'{table.name}' AS relation",
            "'built' AS outcome",
            "count(*) AS row_count",
        ]
        if table.name in _NUMERATORS:
            exprs.append(
                f"coalesce(sum({_NUMERATORS[table.name]}), 0) AS numerator_total"
            )
        count_dfs.append(warehouse[table.layer][table.name].selectExpr(*exprs))
    return union_all(count_dfs)
