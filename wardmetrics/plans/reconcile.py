"""Reconcile row counts and claim totals between the CSV extract and the raw and staged tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from wardmetrics.concurrency import map_concurrently
from wardmetrics.functions.numbers import is_within_one_cent
from wardmetrics.functions.parsing import DECIMAL_AMOUNT, MONEY_TYPE, DOUBLE
from wardmetrics.operators.frames import literal_table, union_all
from wardmetrics.plans.warehouse import RAW, JobFailedError, Warehouse
from wardmetrics.sources.csv_extract import CsvExtract
from wardmetrics.sources.record_census import count_records
from wardmetrics.sources.scratch import checkpoint
from wardmetrics.staging.layouts import TABLE_SPECS

RECONCILIATION_REPORT = "reconciliation"
AUDIT_REPORT = "record_audit"

# Observations are excluded because staging keeps only the numeric ones.
RECONCILED_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "medications",
    "procedures",
)

_CLAIM_TABLE = "encounters"
_CLAIM = "total_claim_cost"


def _merge_metrics_by_key(metric_dfs: list[DataFrame], key: str) -> DataFrame:
    """Merge partial metric rows into one row per key."""
    union_df = union_all(metric_dfs)
    return union_df.groupBy(key).agg(
        *(F.max(c).alias(c) for c in union_df.columns if c != key)
    )


def compare_with_source(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Return one row count check per table, plus one check on the claim total.

    CSV records are counted independently of the loader's parser, and a raw row counts as staged
    only if all its values parse to their target types. Both totals are summed as decimals.
    Floating-point error depends on row count and order, so on a large extract a sum of doubles
    would exceed the one-cent tolerance even for correct data.
    """
    csv_extract = CsvExtract(warehouse.spark, csv_dir)
    csv_extract.require(RECONCILED_TABLES)

    def compute_metrics(table: str) -> DataFrame:
        check_name = lit(table).alias("check_name")
        has_parse_error = reduce(
            or_, (f.is_unreadable() for f in TABLE_SPECS[table].fields if f.can_fail)
        )
        warehouse_aggs = [
            count("*").alias("raw_rows"),
            count_if(~has_parse_error).alias("staging_rows"),
        ]
        csv_metric_dfs = [
            count_records(warehouse.spark, csv_extract.path(table)).select(
                check_name, "csv_rows"
            )
        ]
        if table == _CLAIM_TABLE:
            csv_total = expr(
                f"coalesce(sum({DECIMAL_AMOUNT.or_null(_CLAIM)}), 0) AS csv_total"
            )
            staged_claim_sql = f"CAST({DOUBLE.or_null(_CLAIM)} AS {MONEY_TYPE})"
            csv_metric_dfs.append(csv_extract.read(table).select(check_name, csv_total))
            warehouse_aggs.append(
                expr(f"coalesce(sum({staged_claim_sql}), 0) AS warehouse_total")
            )
        return union_all(
            [
                *csv_metric_dfs,
                warehouse[RAW][f"raw_{table}"].select(check_name, *warehouse_aggs),
            ]
        )

    metric_dfs = map_concurrently(compute_metrics, RECONCILED_TABLES)
    merged_df = checkpoint(_merge_metrics_by_key(metric_dfs, "check_name"))
    counts_df = merged_df.select("check_name", "csv_rows", "raw_rows", "staging_rows")
    abs_diff = F.abs(col("csv_total") - col("warehouse_total"))
    total_df = merged_df.filter(col("check_name") == _CLAIM_TABLE).select(
        lit(_CLAIM).alias("check_name"),
        col("csv_total").cast("double"),
        col("warehouse_total").cast("double"),
        abs_diff.cast("double").alias("abs_diff"),
        is_within_one_cent(abs_diff).alias("passed"),
    )
    counts_match = expr("csv_rows = raw_rows AND raw_rows = staging_rows")
    return union_all([counts_df, total_df]).withColumn(
        "passed", coalesce("passed", counts_match)
    )


def reconcile_extract(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Run the checks and write the report, then raise if any failed or return the results."""
    comparison_df = compare_with_source(csv_dir, warehouse)
    checks = sorted(comparison_df.collect(), key=lambda check: check.check_name)
    failed = [check.check_name for check in checks if not check.passed]
    entries = [
        {k: v for k, v in check.asDict().items() if v is not None} for check in checks
    ]
    warehouse.write_report(
        RECONCILIATION_REPORT, {"passed": not failed, "checks": entries}
    )
    if failed:
        raise JobFailedError(
            f"The warehouse does not match the extract in: {', '.join(failed)}"
        )
    return literal_table(warehouse.spark, checks, comparison_df.schema)


def audit_records(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Compare CSV and raw row counts per table, and count records that CSV readers misparse.

    Unlike ``reconcile_extract``, this accepts files with stray quotes, so it can show what another
    loader dropped. A mismatch marks the written report as failed but does not fail the job.
    """
    csv_extract = CsvExtract(warehouse.spark, csv_dir)
    csv_extract.require(RECONCILED_TABLES)

    def compute_counts(table: str) -> DataFrame:
        raw_count_df = warehouse[RAW][f"raw_{table}"].agg(count("*").alias("raw_rows"))
        counts_df = union_all(
            [count_records(warehouse.spark, csv_extract.path(table)), raw_count_df]
        )
        return counts_df.withColumn("table_name", lit(table))

    audit_df = _merge_metrics_by_key(
        map_concurrently(compute_counts, RECONCILED_TABLES), "table_name"
    )
    audit_df = audit_df.withColumn("passed", col("csv_rows") == col("raw_rows"))
    rows = sorted(audit_df.collect())
    report = {
        "passed": all(row.passed for row in rows),
        "tables": [row.asDict() for row in rows],
    }
    warehouse.write_report(AUDIT_REPORT, report)
    return literal_table(warehouse.spark, rows, audit_df.schema)
