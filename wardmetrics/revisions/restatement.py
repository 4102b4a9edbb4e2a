"""Report how published measures change when their source data is corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardmetrics.measures.yearly import MEASURE_KEY

_MEASURE_VALUE_COLUMNS = ("numerator", "denominator", "rate")


def compare_measures(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join two versions of the measure mart, setting ``changed`` where counts differ."""
    before_df, after_df = (
        df.select(
            *MEASURE_KEY,
            *(col(name).alias(f"{prefix}_{name}") for name in _MEASURE_VALUE_COLUMNS),
        )
        for prefix, df in (("old", old_df), ("new", new_df))
    )
    is_unchanged = expr(
        "old_numerator <=> new_numerator AND old_denominator <=> new_denominator"
    )
    return before_df.join(after_df, MEASURE_KEY, "full").withColumn(
        "changed", ~is_unchanged
    )
