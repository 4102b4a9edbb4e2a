"""Find data quality violations. Each function returns an empty DataFrame when its rule passes.

Value-level rules aggregate by value first, so even a heavily skewed value is reduced to a single
row per partition before any shuffle or join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from wardmetrics.measures.yearly import MEASURE_KEY, PROPORTION
from wardmetrics.operators.frames import union_all
from wardmetrics.readmissions.mart import READMITTED, is_readmitted
from wardmetrics.readmissions.stays import NEXT_ADMISSION


def _count_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("occurrences"))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values with their ``occurrences``."""
    return _count_occurrences(df.filter(col(column).isNotNull()), column).filter(
        "occurrences > 1"
    )


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(col(column).isNull())


def find_orphan_values(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return non-null values missing from the parent's ``column``, with their ``occurrences``."""
    counts_df = _count_occurrences(df.filter(col(column).isNotNull()), column)
    return counts_df.join(parent_df.select(column).distinct(), column, "left_anti")


def find_unexpected_values(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return non-null values not in ``allowed_values``, with their ``occurrences``."""
    return _count_occurrences(df.filter(~col(column).isin(*allowed_values)), column)


def repeated_measures(measures: DataFrame) -> DataFrame:
    """Return duplicated (measure, year) keys with their ``occurrences``."""
    return _count_occurrences(measures, *MEASURE_KEY).filter("occurrences > 1")


def impossible_proportions(measures: DataFrame) -> DataFrame:
    """Return proportions whose numerator exceeds the denominator. Rates per 1,000 are exempt."""
    return measures.filter(col("rate_unit") == PROPORTION).filter(
        "numerator > denominator"
    )


def find_measure_rule_violations(measures: DataFrame) -> DataFrame:
    """Return one row per violated rule, measure and year, with its ``offending_rows`` count."""
    violations_by_rule = {
        "measure_grain": repeated_measures(measures),
        "numerator_bound": _count_occurrences(
            impossible_proportions(measures), *MEASURE_KEY
        ),
    }
    return union_all(
        df.select(lit(rule).alias("check_name"), "*")
        for rule, df in violations_by_rule.items()
    ).withColumnRenamed("occurrences", "offending_rows")


def find_invalid_readmissions(
    mart_df: DataFrame, stays_df: DataFrame, window_days: int
) -> DataFrame:
    """Return flagged stays whose next unplanned admission is missing or outside the window."""
    next_admission = col(NEXT_ADMISSION)
    in_window = is_readmitted(window_days) & (next_admission > col("discharged_at"))
    failure_reason = when(next_admission.isNull(), "no_admission").otherwise(
        "outside_window"
    )
    return (
        mart_df.filter(col(READMITTED))
        .select("encounter_id")
        .join(stays_df, "encounter_id", "left")
        .filter(~in_window)
        .select(
            "encounter_id",
            "discharged_at",
            next_admission,
            failure_reason.alias("problem"),
        )
    )
