"""Check that clinical rows reference an existing encounter for the same patient.

Rows are matched to encounters with two aggregations instead of a join: first by encounter and
patient, then by encounter. Both partially aggregate before the shuffle, so a skewed key cannot
overload a task.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardmetrics.operators.frames import union_all

# A row's link status based only on its (encounter_id, patient_id) pair.
_PAIR_STATUS_CONDITIONS = {
    "linked": "patient_id IS NOT NULL AND is_encounter",
    "other_patient": "patient_id IS NOT NULL AND NOT is_encounter",
    "no_patient": "patient_id IS NULL",
}

# Encounter-level status. When not null, it overrides the pair status of all rows with that ID.
_ENCOUNTER_STATUS_SQL = """CASE
    WHEN encounter_id IS NULL THEN 'no_encounter'
    WHEN NOT any(is_encounter) THEN 'unknown_encounter'
    WHEN NOT any(is_encounter AND patient_id IS NOT NULL) THEN 'no_patient' END"""


def count_encounter_links(
    relations: Mapping[str, DataFrame], encounters_df: DataFrame
) -> DataFrame:
    """Return the ``row_count`` for each observed ``relation`` and link ``status``."""
    count_cols = {
        f"{name}_{status}": (name, status)
        for name in relations
        for status in _PAIR_STATUS_CONDITIONS
    }
    encounter_aggs = [
        expr(f"sum(if({_PAIR_STATUS_CONDITIONS[status]}, {name}, 0)) AS {count_col}")
        for count_col, (name, status) in count_cols.items()
    ]
    stack_args = ", ".join(
        f"'{name}', coalesce(imposed, '{status}'), {count_col}"
        for count_col, (name, status) in count_cols.items()
    )
    return (
        _count_rows_per_pair(relations, encounters_df)
        .groupBy("encounter_id")
        .agg(expr(_ENCOUNTER_STATUS_SQL).alias("imposed"), *encounter_aggs)
        .groupBy("imposed")
        .agg(*(F.sum(count_col).alias(count_col) for count_col in count_cols))
        .selectExpr(
            f"stack({len(count_cols)}, {stack_args}) AS (relation, status, tally)"
        )
        .filter("tally > 0")
        .groupBy("relation", "status")
        .agg(F.sum("tally").alias("row_count"))
    )


def _count_rows_per_pair(
    relations: Mapping[str, DataFrame], encounters_df: DataFrame
) -> DataFrame:
    """Count each relation's rows per encounter and patient ID; flag pairs found in encounters."""
    key_cols = ["encounter_id", "patient_id"]
    sources = enumerate([encounters_df, *relations.values()])
    count_exprs = [
        f"count_if(source = {n}) AS {name}" for n, name in enumerate(relations, start=1)
    ]
    return (
        union_all(
            df.selectExpr(*key_cols, f"{index} AS source") for index, df in sources
        )
        .groupBy(*key_cols)
        .agg(expr("any(source = 0) AS is_encounter"), *map(expr, count_exprs))
    )
