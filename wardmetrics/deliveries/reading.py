"""Validate and parse delivered CSV files using each file's own header.

A delivery is a row with a ``file_id``, the ``source_table`` it feeds and the file's ``content``.
A file that fails validation is rejected in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    explode,
    expr,
    lit,
    size,
    transform,
    when,
)

from wardmetrics.functions import csv_text
from wardmetrics.operators.frames import with_pushdown_barrier
from wardmetrics.staging.layouts import ENCOUNTERS, PROCEDURES, Field, TableSpec

DELIVERED_LAYOUTS = (ENCOUNTERS, PROCEDURES)
STATUS_OK = "ok"


def _header_index_sql(field: Field) -> str:
    """Build SQL for a field's zero-based index in the file header, or null if it is absent."""
    position_exprs = (
        f"nullif(array_position(header, '{name}'), 0)" for name in field.sources
    )
    return f"(int(coalesce({', '.join(position_exprs)})) - 1)"


def _has_required_columns_sql(layout: TableSpec) -> str:
    all_present = " AND ".join(
        f"{_header_index_sql(field)} IS NOT NULL" for field in layout.fields
    )
    return f"(source_table = '{layout.table}' AND {all_present})"


def parse_files(deliveries: DataFrame) -> DataFrame:
    """Replace ``content`` with the parsed ``header``, data ``records`` and a validation ``status``.

    The status is the first that applies of ``empty``, ``malformed`` (an unclosed quote or a wrong
    field count), ``incomplete`` (a required column is missing) and ``ok``.
    """
    content = col("content")
    rows = transform(csv_text.split_records(content), csv_text.split_fields)
    is_ragged = exists("records", lambda record: size(record) != size("header"))
    status = (
        when(csv_text.has_unbalanced_quotes(content) | is_ragged, "malformed")
        .when(col("header").isNull(), "empty")
        .when(
            expr(" OR ".join(map(_has_required_columns_sql, DELIVERED_LAYOUTS))),
            STATUS_OK,
        )
        .otherwise("incomplete")
    )
    # Repartition first: parsing costs far more than the shuffle, and one compressed block can
    # hold a lot of text.
    return with_pushdown_barrier(
        deliveries.repartition("file_id")
        .withColumn("rows", rows)
        .withColumn("header", csv_text.column_names("get(rows, 0)"))
        .withColumn("records", F.slice("rows", 2, array_size("rows")))
        .withColumn("status", status)
        .drop("content", "rows")
    )


def get_file_statuses(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each parsed file's status, with field and record counts if it is well-formed."""
    is_well_formed = col("status").isin(STATUS_OK, "incomplete")
    return parsed.select(
        "file_id",
        "source_table",
        "status",
        when(is_well_formed, size("header")).alias("header_fields"),
        when(is_well_formed, size("records")).cast("long").alias("record_count"),
        *extra_columns,
    )


def filter_accepted_files(parsed: DataFrame, layout: TableSpec) -> DataFrame:
    """Return the given table's parsed files that passed validation."""
    return parsed.filter(
        (col("source_table") == layout.table) & (col("status") == STATUS_OK)
    )


def source_column_name(field: Field) -> Column:
    """Return the header name a field was read from, for use on ``extract_file_records`` output."""
    return col(f"{field.source}_column") if field.older_sources else lit(field.source)


def extract_file_records(parsed: DataFrame, layout: TableSpec) -> DataFrame:
    """Explode a table's accepted files into ``file_id`` and the layout's raw string columns.

    Each column with a legacy name also gets ``<name>_column``, the header name used in its file.
    """
    source_name_columns = {
        f"{field.source}_column": expr(f"header[{_header_index_sql(field)}]")
        for field in layout.fields
        if field.older_sources
    }
    header_indices = expr(f"array({', '.join(map(_header_index_sql, layout.fields))})")
    value_exprs = [
        f"{csv_text.unquote_field_sql(f'record[places[{index}]]')} AS `{field.source}`"
        for index, field in enumerate(layout.fields)
    ]
    return (
        filter_accepted_files(parsed, layout)
        .withColumns({"places": header_indices, **source_name_columns})
        .withColumn("record", explode("records"))
        .selectExpr("file_id", *value_exprs, *source_name_columns)
    )
