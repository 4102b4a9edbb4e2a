"""Load a CSV extract into the warehouse's raw layer, with all columns as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardmetrics.concurrency import map_concurrently
from wardmetrics.operators.frames import union_all
from wardmetrics.plans.warehouse import RAW, Warehouse
from wardmetrics.sources.csv_extract import CsvExtract
from wardmetrics.staging.layouts import TABLE_SPECS

EXTRACT_TABLES = (*TABLE_SPECS, "organizations", "providers", "payers")


def load_extract(
    csv_dir: str, warehouse: Warehouse, tables: Sequence[str] = EXTRACT_TABLES
) -> DataFrame:
    """Overwrite the raw tables and return their row, non-null value and character counts.

    Tables are published together after all writes finish. A missing export, malformed record or
    interruption therefore leaves the previous load intact, and the job is safe to rerun. All files
    are validated before any write, so a malformed extract only costs the validation pass.
    """
    csv_extract = CsvExtract(warehouse.spark, csv_dir)
    draft = warehouse[RAW].draft()
    csv_extract.require(tables)
    csv_extract.prepare(tables)

    def load_table(table: str) -> DataFrame:
        return _compute_table_stats(
            table, draft.write(f"raw_{table}", csv_extract.read(table))
        )

    stats_dfs = map_concurrently(load_table, tables)
    draft.publish()
    return union_all(stats_dfs)


def get_load_stats(
    warehouse: Warehouse, tables: Sequence[str] = EXTRACT_TABLES
) -> DataFrame:
    """Return the same statistics as ``load_extract`` for the currently published raw tables."""
    raw_layer = warehouse[RAW]
    return union_all(
        map_concurrently(
            lambda table: _compute_table_stats(table, raw_layer[f"raw_{table}"]), tables
        )
    )


def _compute_table_stats(table: str, df: DataFrame) -> DataFrame:
    columns = [f"c{index}" for index in range(len(df.columns))]
    return df.toDF(*columns).selectExpr(
        f"'{table}' AS table_name",
        "count(*) AS row_count",
        " + ".join(f"count({column})" for column in columns) + " AS filled_values",
        " + ".join(f"coalesce(sum(length({column})), 0)" for column in columns)
        + " AS text_length",
    )
