"""Patient history as of each admission: recent visits, medications and chronic conditions.

Each feature is a running count over time. The ``*_changes`` functions emit timestamped deltas,
and ``with_history`` sums any combination of them as of every admission in a single pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack, when

from wardmetrics.functions.times import days, next_instant
from wardmetrics.operators.frames import union_all
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.operators.timeline import TIMESTAMP_COLUMN, Timeline
from wardmetrics.rules import (
    CONDITION_GROUPS,
    DEFAULT_RULES,
    EMERGENCY,
    INPATIENT,
    Rules,
)
from wardmetrics.sources.code_lists import CHRONIC_CONDITION
from wardmetrics.staging.extract import Extract

VISIT_COUNTS = ("prior_inpatient_365d", "ed_visits_180d")
MEDICATION_COUNT = "active_medications_at_admit"
CONDITION_FLAGS = tuple(f"has_{group}" for group in CONDITION_GROUPS)

_CONDITION_BITS = "condition_bits"


def chronic_onsets(extract: Extract) -> DataFrame:
    """Return the earliest onset per patient and chronic condition group, even if resolved."""
    return (
        extract.listed("conditions", CHRONIC_CONDITION)
        .groupBy("patient_id", col("category").alias("condition_group"))
        .agg(F.min("onset_date").alias("first_onset_date"))
    )


def _explode_interval_deltas(start_at: Column, end_at: Column) -> Column:
    """Emit a ``step`` of +1 at ``start_at`` and -1 at ``end_at``. A null time never applies."""
    return stack(lit(2), start_at, lit(1), end_at, lit(-1)).alias(
        TIMESTAMP_COLUMN, "step"
    )


def visit_changes(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the deltas for the inpatient and emergency visit counts.

    A visit counts from just after its start until its look-back window ends.
    """
    is_inpatient = col("encounter_class") == INPATIENT
    look_back = when(is_inpatient, days(rules.inpatient_look_back_days)).otherwise(
        days(rules.emergency_look_back_days)
    )
    valid_from = next_instant(col("started_at"))
    inpatient_count_col, emergency_count_col = VISIT_COUNTS
    return (
        extract.staged("encounters", encounter_class=(INPATIENT, EMERGENCY))
        .dropDuplicates(["encounter_id", "patient_id", "encounter_class"])
        .select(
            "patient_id",
            "encounter_class",
            _explode_interval_deltas(valid_from, valid_from + look_back),
        )
        .select(
            "patient_id",
            TIMESTAMP_COLUMN,
            when(is_inpatient, col("step")).alias(inpatient_count_col),
            when(~is_inpatient, col("step")).alias(emergency_count_col),
        )
    )


def medication_changes(extract: Extract) -> DataFrame:
    """Return the deltas for the active medication count.

    A prescription counts from its start until its stop. Zero or negative durations are ignored.
    """
    start_at = expr("if(stopped_at <= started_at, NULL, started_at)")
    end_at = expr("if(stopped_at > started_at, stopped_at, NULL)")
    deltas = extract.staged("medications").select(
        "patient_id", _explode_interval_deltas(start_at, end_at)
    )
    return deltas.withColumnRenamed("step", MEDICATION_COUNT)


def condition_changes(onsets: DataFrame) -> DataFrame:
    """Return deltas that flag each condition permanently from its first onset date.

    Each group has one bit and at most one onset per patient, so the deltas sum to a bitmask.
    """
    bit_cases = " ".join(
        f"WHEN '{group}' THEN {1 << i}" for i, group in enumerate(CONDITION_GROUPS)
    )
    return onsets.selectExpr(
        "patient_id",
        f"CAST(first_onset_date AS TIMESTAMP_NTZ) AS {TIMESTAMP_COLUMN}",
        f"CASE condition_group {bit_cases} END AS {_CONDITION_BITS}",
    )


def with_history(stays: DataFrame, hot_keys: HotKeys, *changes: DataFrame) -> DataFrame:
    """Add non-null counts and flags by summing ``changes`` as of ``admitted_at``."""
    events = union_all(changes)
    value_cols = [
        name for name in events.columns if name not in ("patient_id", TIMESTAMP_COLUMN)
    ]
    stays_with_totals = (
        Timeline(["patient_id"], hot_keys)
        .totals(stays, col("admitted_at"), events, dict.fromkeys(value_cols, F.sum))
        .fillna(0, value_cols)
    )
    if _CONDITION_BITS not in value_cols:
        return stays_with_totals
    flag_exprs = [
        f"getbit({_CONDITION_BITS}, {i}) = 1 AS {flag}"
        for i, flag in enumerate(CONDITION_FLAGS)
    ]
    return stays_with_totals.selectExpr("*", *flag_exprs).drop(_CONDITION_BITS)
