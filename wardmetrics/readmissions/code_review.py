"""Usage and impact reports for code list maintainers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    year,
)

from wardmetrics.functions.numbers import sum_or_zero
from wardmetrics.functions.times import next_instant
from wardmetrics.operators.frames import union_all
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.operators.timeline import TIMESTAMP_COLUMN, Timeline
from wardmetrics.readmissions import mart
from wardmetrics.readmissions.stays import (
    TIMING_COLUMNS,
    classified_stays,
    with_next_admission,
    within_window,
)
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.sources.code_lists import (
    CHRONIC_CONDITION,
    PLANNED_ADMISSION,
    PLANNED_PROCEDURE,
)
from wardmetrics.sources.scratch import checkpoint
from wardmetrics.staging.extract import Extract

# The staged table and column that each list is matched against.
MATCHED_COLUMNS = {
    CHRONIC_CONDITION: ("conditions", "snomed_code"),
    PLANNED_ADMISSION: ("encounters", "encounter_description"),
    PLANNED_PROCEDURE: ("procedures", "snomed_code"),
}
PLANNED_LISTS = (PLANNED_ADMISSION, PLANNED_PROCEDURE)


def code_usage(entries: DataFrame, extract: Extract) -> DataFrame:
    """Count the occurrences and matching source rows of each distinct code list entry."""
    usage = union_all(
        extract.staged(table)
        .groupBy(col(column).alias("code"))
        .agg(lit(list_name).alias("list_name"), count("*").alias("matched_rows"))
        for list_name, (table, column) in MATCHED_COLUMNS.items()
    )
    return (
        entries.groupBy("list_name", "code", "category")
        .agg(count("*").alias("times_listed"))
        .join(usage, ["list_name", "code"], "left")
        .fillna(0, ["matched_rows"])
    )


def category_impact(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the yearly readmission measure with each planned-stay category removed in turn.

    The measure is not rebuilt per category. Removing one only reclassifies the stays that match
    no other planned category, so the result is the baseline plus the delta from those few stays.
    """
    extract.prepare("patients", "procedures")
    hot_keys = extract.hot_patients()
    candidate_stays = (
        classified_stays(extract, rules)
        .join(_single_category_encounters(extract), "encounter_id", "left")
        .filter("is_acute AND (NOT is_planned OR scenario IS NOT NULL)")
        .select(*TIMING_COLUMNS, "scenario")
    )
    stays = checkpoint(with_next_admission(candidate_stays, hot_keys))
    index_candidates = checkpoint(
        mart.label_index_stays(
            stays.withColumn("is_planned", lit(False)), extract, rules
        ).select(
            "encounter_id", "patient_id", "discharged_at", "scenario", mart.READMITTED
        )
    )
    deltas = _changes(index_candidates, stays.filter("is_planned"), hot_keys, rules)
    baseline = _baseline_measure_per_scenario(index_candidates, extract)
    totals = (
        union_all([baseline, deltas])
        .groupBy("scenario.list_name", "scenario.category", "measurement_year")
        .agg(
            (sum_or_zero("readmissions") + sum_or_zero("numerator_change")).alias(
                "numerator"
            ),
            (sum_or_zero("stays") + sum_or_zero("denominator_change")).alias(
                "denominator"
            ),
            sum_or_zero("numerator_change").alias("numerator_change"),
            sum_or_zero("denominator_change").alias("denominator_change"),
        )
    )
    return totals.filter(extract.period.is_reported(rules))


def _single_category_encounters(extract: Extract) -> DataFrame:
    """Return encounters that match exactly one planned category, stored in ``scenario``."""
    reasons = []
    for list_name in PLANNED_LISTS:
        table, column = MATCHED_COLUMNS[list_name]
        matched = extract.listed(table, list_name, column)
        reason = struct(lit(list_name).alias("list_name"), "category")
        reasons.append(matched.select("encounter_id", reason.alias("reason")))
    return (
        union_all(reasons)
        .groupBy("encounter_id")
        .agg(F.min("reason").alias("scenario"), F.max("reason").alias("last_reason"))
        .filter("scenario = last_reason")
        .drop("last_reason")
    )


def _changes(
    index_candidates: DataFrame,
    reclassified: DataFrame,
    hot_keys: HotKeys,
    rules: Rules,
) -> DataFrame:
    """Compute each scenario's yearly deltas from reclassified index stays and readmissions."""
    # A baseline index stay can only change in scenarios that reclassify a stay of the same patient.
    affected_stays = hot_keys.join(
        index_candidates.filter(col("scenario").isNull() & ~col(mart.READMITTED)).drop(
            "scenario"
        ),
        reclassified.select("patient_id", "scenario").distinct(),
        "patient_id",
        "inner",
        "encounter_id",
    )
    added_stays = index_candidates.filter("scenario IS NOT NULL").withColumn(
        "is_added", lit(True)
    )
    stays_with_next = Timeline(
        ["patient_id", "scenario"], hot_keys, look_ahead=True
    ).totals(
        union_all([added_stays, affected_stays]),
        next_instant(col("discharged_at")),
        reclassified.withColumns(
            {TIMESTAMP_COLUMN: col("admitted_at"), "next_freed_at": col("admitted_at")}
        ),
        {"next_freed_at": F.min},
    )
    has_new_readmission = within_window(
        col("next_freed_at"), rules.readmission_window_days
    )
    return stays_with_next.groupBy(
        "scenario", year("discharged_at").alias("measurement_year")
    ).agg(
        count_if(col(mart.READMITTED) | has_new_readmission).alias("numerator_change"),
        count_if("is_added").alias("denominator_change"),
    )


def _baseline_measure_per_scenario(
    index_candidates: DataFrame, extract: Extract
) -> DataFrame:
    """Return the baseline counts per calendar year, repeated for every scenario."""
    yearly_counts = (
        index_candidates.filter("scenario IS NULL")
        .groupBy(year("discharged_at").alias("measurement_year"))
        .agg(count_if(mart.READMITTED).alias("readmissions"), count("*").alias("stays"))
    )
    return (
        extract.code_lists.categories(*PLANNED_LISTS)
        .withColumn("years", yearly_counts.agg(collect_list(struct("*"))).scalar())
        .select(struct("list_name", "category").alias("scenario"), inline("years"))
    )
