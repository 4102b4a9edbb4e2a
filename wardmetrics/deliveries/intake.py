"""Ingest delivered files, quarantining invalid files and records for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, struct, when

from wardmetrics.deliveries.reading import (
    DELIVERED_LAYOUTS,
    STATUS_OK,
    extract_file_records,
    get_file_statuses,
    parse_files,
    source_column_name,
)
from wardmetrics.operators.frames import union_all
from wardmetrics.sources.scratch import checkpoint
from wardmetrics.sources.versions import VersionedFolder
from wardmetrics.staging.layouts import PROCEDURES, TableSpec


def filter_deliveries(deliveries: DataFrame, layout: TableSpec) -> DataFrame:
    """Return the files delivered for the given table."""
    return deliveries.filter(col("source_table") == layout.table)


def ingest_deliveries(
    deliveries: DataFrame, layout: TableSpec, review_folder: VersionedFolder
) -> DataFrame:
    """Return raw records from a table's accepted files and list rejected files in ``review_folder``."""
    parsed = checkpoint(parse_files(filter_deliveries(deliveries, layout)))
    rejected_files = get_file_statuses(parsed).filter(col("status") != STATUS_OK)
    review_folder.replace(f"rejected_{layout.table}_files", rejected_files)
    return extract_file_records(parsed, layout)


def stage_procedure_files(
    deliveries: DataFrame, review_folder: VersionedFolder
) -> DataFrame:
    """Return typed procedure records from files of any export version.

    Records with an unparseable timestamp are quarantined in ``review_folder`` so that one bad
    value does not block a site's whole file.
    """
    time_field = PROCEDURES.field("performed_at")
    records = ingest_deliveries(deliveries, PROCEDURES, review_folder)
    review_folder.replace(
        "quarantined_procedures", records.filter(time_field.is_unreadable())
    )
    typed_columns = map(expr, PROCEDURES.projection(records.columns))
    valid_records = records.filter(~time_field.is_unreadable())
    return valid_records.select(
        "file_id", *typed_columns, source_column_name(time_field).alias("time_column")
    )


def list_typing_errors(deliveries: DataFrame) -> DataFrame:
    """Return the values in accepted files that would fail staging, counted by file and column."""
    error_dfs = []
    for layout in DELIVERED_LAYOUTS:
        field_checks = [
            struct(
                source_column_name(field).alias("column_name"),
                when(field.is_unreadable(), col(field.source)).alias("bad_value"),
            )
            for field in layout.fields
            if field.can_fail
        ]
        records = extract_file_records(
            parse_files(filter_deliveries(deliveries, layout)), layout
        )
        error_dfs.append(records.select("file_id", inline(array(*field_checks))))
    return (
        union_all(error_dfs)
        .filter(col("bad_value").isNotNull())
        .groupBy("file_id", "column_name", "bad_value")
        .agg(count("*").alias("occurrences"))
    )
