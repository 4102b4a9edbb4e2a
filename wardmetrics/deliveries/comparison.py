"""Reconcile the encounter files delivered by sites against the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct, when

from wardmetrics.deliveries.intake import filter_deliveries
from wardmetrics.deliveries.reading import (
    filter_accepted_files,
    extract_file_records,
    parse_files,
)
from wardmetrics.functions.numbers import is_within_one_cent, sum_or_zero
from wardmetrics.functions.parsing import DECIMAL_AMOUNT
from wardmetrics.operators.frames import union_all
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.sources.scratch import checkpoint
from wardmetrics.staging.layouts import ENCOUNTERS


def _join_stored_encounters(
    records: DataFrame, raw_encounters: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left join encounters on ``id``, adding ``columns`` as a ``stored`` struct (null if unmatched)."""
    ids = records.select("id")
    hot_keys = HotKeys.find(ids.union(raw_encounters.select("id")), "id")
    stored_encounters = (
        hot_keys.join(raw_encounters, ids.distinct(), "id", "left_semi")
        .dropDuplicates(["id"])
        .select("id", struct(*columns).alias("stored"))
    )
    return hot_keys.join(records, stored_encounters, "id", "left", "file_id")


def compare_file_totals(deliveries: DataFrame, raw_encounters: DataFrame) -> DataFrame:
    """Compare each accepted file's record count and exact claim total with the warehouse."""
    cost = expr(DECIMAL_AMOUNT.or_null("total_claim_cost")).alias("cost")
    parsed = checkpoint(parse_files(filter_deliveries(deliveries, ENCOUNTERS)))
    records = extract_file_records(parsed, ENCOUNTERS).select(
        "file_id", "id", struct(cost).alias("sent")
    )
    accepted_file_ids = filter_accepted_files(parsed, ENCOUNTERS).select("file_id")
    row_counts_match = col("csv_rows") == col("found_rows")
    return (
        union_all(
            [_join_stored_encounters(records, raw_encounters, cost), accepted_file_ids]
        )
        .groupBy("file_id")
        .agg(
            count("sent").alias("csv_rows"),
            count("stored").alias("found_rows"),
            sum_or_zero("sent.cost").alias("csv_total"),
            sum_or_zero("stored.cost").alias("warehouse_total"),
        )
        .withColumn("abs_diff", F.abs(col("csv_total") - col("warehouse_total")))
        .withColumn("passed", row_counts_match & is_within_one_cent(col("abs_diff")))
    )


def find_record_differences(
    deliveries: DataFrame, raw_encounters: DataFrame
) -> DataFrame:
    """Return a row per delivered encounter ``missing`` from the warehouse or per mismatched column.

    Values are compared as exact strings, with empty strings treated as null.
    """
    compared_columns = [
        field.source for field in ENCOUNTERS.fields if field.source != "id"
    ]
    parsed = parse_files(filter_deliveries(deliveries, ENCOUNTERS))
    records = checkpoint(
        extract_file_records(parsed, ENCOUNTERS).filter(col("id").isNotNull())
    )
    mismatch_exprs = [
        expr(f"if({name} <=> nullif(stored.{name}, ''), NULL, '{name}')")
        for name in compared_columns
    ]
    problems = when(col("stored").isNull(), lit(["missing"])).otherwise(
        array(*mismatch_exprs)
    )
    return (
        _join_stored_encounters(records, raw_encounters, *compared_columns)
        .select(
            "file_id",
            col("id").alias("encounter_id"),
            explode(problems).alias("problem"),
        )
        .filter(col("problem").isNotNull())
        .distinct()
    )
