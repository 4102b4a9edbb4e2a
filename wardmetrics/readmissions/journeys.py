"""Relationships between a patient's stays: readmission pairs, readmission chains and transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from wardmetrics.functions.numbers import sum_or_zero
from wardmetrics.functions.times import days_between, next_instant
from wardmetrics.operators.frames import union_all
from wardmetrics.operators.paths import resolve_terminal_nodes
from wardmetrics.operators.timeline import Timeline
from wardmetrics.readmissions.mart import filter_index_stays
from wardmetrics.readmissions.stays import (
    TIMING_COLUMNS,
    admissions,
    classified_stays,
    is_unplanned_acute,
    with_next_unplanned,
    within_window,
)
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.sources.scratch import checkpoint
from wardmetrics.staging.extract import Extract

_VALID_STAY_FILTER = "patient_id IS NOT NULL AND discharged_at >= admitted_at"


def readmission_pairs(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pair each readmitted index stay with its readmission, breaking ties by smallest id."""
    extract.prepare("patients", "procedures")
    stays = classified_stays(extract, rules, "organization_id").filter(
        is_unplanned_acute()
    )
    details = struct(
        "admitted_at", "encounter_id", "total_claim_cost", "organization_id"
    )
    stays_with_next = with_next_unplanned(
        stays, extract.hot_patients(), "next", details
    )
    readmitted_at = col("next.admitted_at")
    return (
        filter_index_stays(stays_with_next, extract, rules)
        .filter(within_window(readmitted_at, rules.readmission_window_days))
        .select(
            "encounter_id",
            "patient_id",
            col("next.encounter_id").alias("readmission_encounter_id"),
            readmitted_at.alias("readmitted_at"),
            days_between(col("discharged_at"), readmitted_at).alias("gap_days"),
            col("next.total_claim_cost").alias("readmission_cost"),
            (col("next.organization_id") == col("organization_id")).alias(
                "same_organization"
            ),
        )
    )


def readmission_chains(extract: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map each unplanned acute stay to the last stay in its chain of consecutive readmissions."""
    stays = (
        classified_stays(extract, rules)
        .filter(is_unplanned_acute())
        .filter(_VALID_STAY_FILTER)
        .select(*TIMING_COLUMNS)
    )
    stay = struct("encounter_id", "patient_id", "discharged_at").alias("stay")
    stays_with_next = with_next_unplanned(
        stays, extract.hot_patients(), "next", struct("admitted_at", stay)
    )
    in_window = within_window(col("next.admitted_at"), rules.readmission_window_days)
    edges = checkpoint(
        stays_with_next.select(
            stay.alias("node"), when(in_window, col("next.stay")).alias("target")
        )
    )
    has_successor = col("target").isNotNull()
    terminal_nodes = edges.filter(~has_successor).selectExpr(
        "node", "node AS target", "0L AS steps"
    )
    return union_all(
        [resolve_terminal_nodes(edges.filter(has_successor)), terminal_nodes]
    ).select(
        "node.encounter_id",
        "node.patient_id",
        col("target.encounter_id").alias("last_encounter_id"),
        col("target.discharged_at").alias("last_discharged_at"),
        col("steps").alias("readmissions_ahead"),
    )


def stay_episodes(extract: Extract) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes of continuous care.

    A stay starts a new episode if all earlier stays ended before its admission. Each stay is
    assigned to the most recently started episode.
    """
    admitted_at = col("admitted_at")
    discharged_at = col("discharged_at")
    timeline = Timeline(["patient_id"], extract.hot_patients())
    stays = (
        admissions(extract, "organization_id")
        .filter(_VALID_STAY_FILTER)
        .drop("encounter_description", "length_of_stay_days")
    )
    stays_with_prior_end = timeline.own_totals(
        stays,
        probe_at=admitted_at,
        event_at=next_instant(admitted_at),
        values={"in_hospital_until": discharged_at},
        totals={"in_hospital_until": F.max},
    )
    is_episode_start = coalesce(col("in_hospital_until") < admitted_at, lit(True))
    stays_with_episode = timeline.own_totals(
        stays_with_prior_end,
        probe_at=admitted_at,
        event_at=when(is_episode_start, admitted_at),
        values={"started_at": admitted_at},
        totals={"started_at": F.max},
    )
    return stays_with_episode.groupBy("patient_id", "started_at").agg(
        F.max(discharged_at).alias("ended_at"),
        count("*").alias("stays"),
        count_distinct("organization_id").alias("organizations"),
        sum_or_zero("total_claim_cost").alias("total_claim_cost"),
    )
