"""Edge case tests for the stay and readmission rules, with hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    CODE_LISTS,
    assert_same_rows,
    collect_by_key,
    largest_partition_share,
    make_extract,
    patient,
    setting,
    make_stay,
    make_visit,
)
from wardmetrics import Rules
from wardmetrics.operators.frames import literal_table
from wardmetrics.readmissions import journeys, mart
from wardmetrics.readmissions.stays import inpatient_stays
from wardmetrics.sources.code_lists import (
    CHRONIC_CONDITION,
    CodeLists,
    standard_code_lists,
)

BASE_TIMESTAMP = datetime(2020, 1, 1, 10)


def timestamp_at(days: float, seconds: int = 0) -> str:
    return (BASE_TIMESTAMP + timedelta(days=days, seconds=seconds)).isoformat()


EXTRACT_END_VISIT = make_visit("last", "nobody", timestamp_at(1000))


def make_readmission_extract(spark, encounters, **other_tables):
    patients = [
        patient(patient_id)
        for patient_id in {row["patient"] for row in encounters}
        if patient_id
    ]
    other_tables.setdefault("patients", patients)
    return make_extract(
        spark, encounters=[*encounters, EXTRACT_END_VISIT], **other_tables
    )


def test_length_of_stay_counts_hour_boundaries_and_determines_is_acute(spark):
    stays = [
        make_stay("over the hour", "p", "2020-01-01T10:59:00", "2020-01-01T11:01:00"),
        make_stay("within the hour", "p", "2020-01-01T10:01:00", "2020-01-01T10:59:00"),
        make_stay("just acute", "p", "2020-01-01T10:00:00", "2020-01-31T10:59:00"),
        make_stay("just long", "p", "2020-01-01T10:00:00", "2020-01-31T11:00:00"),
        make_stay("clock change", "p", "2019-03-10T00:00:00", "2019-03-11T00:00:00"),
        make_stay("reversed", "p", "1969-01-02T00:00:00", "1969-01-01T00:30:00"),
        make_stay("open", "p", "2020-01-01T10:00:00", None),
    ]
    stays_df = inpatient_stays(make_readmission_extract(spark, stays))
    assert collect_by_key(
        stays_df, "encounter_id", "length_of_stay_days", "is_acute"
    ) == {
        "over the hour": (1 / 24, True),
        "within the hour": (0, True),
        "just acute": (30, True),
        "just long": (721 / 24, False),
        "clock change": (1, True),
        "reversed": (-1, True),
        "open": (None, None),
    }


def test_readmission_requires_unplanned_acute_stay_within_window(spark):
    subsequent_stays = {
        "at discharge": [(timestamp_at(0), timestamp_at(1), None)],
        "a second later": [(timestamp_at(0, 1), timestamp_at(1), None)],
        "on the last second": [(timestamp_at(30), timestamp_at(31), None)],
        "a second too late": [(timestamp_at(30, 1), timestamp_at(31), None)],
        "planned": [(timestamp_at(5), timestamp_at(6), "Booked")],
        "planned, then unplanned": [
            (timestamp_at(5), timestamp_at(6), "Booked"),
            (timestamp_at(20), timestamp_at(21), "booked"),
        ],
        "by procedure": [(timestamp_at(5), timestamp_at(6), None)],
        "long": [(timestamp_at(5), timestamp_at(50), None)],
        "still in hospital": [(timestamp_at(5), None, None)],
    }
    stays = [
        make_stay(case_id, case_id, timestamp_at(-2), timestamp_at(0))
        for case_id in subsequent_stays
    ] + [
        make_stay(f"{case_id} {n}", case_id, start, stop, description=description)
        for case_id, case_stays in subsequent_stays.items()
        for n, (start, stop, description) in enumerate(case_stays)
    ]
    procedures = [
        {"encounter": "by procedure 0", "code": code} for code in ("chemo", "dialysis")
    ]
    outcomes_df = mart.readmission_outcomes(
        make_readmission_extract(spark, stays, procedures=procedures)
    )
    flags = collect_by_key(outcomes_df, "encounter_id", "readmitted_30d")
    assert {case_id for case_id in subsequent_stays if flags[case_id]} == {
        "a second later",
        "on the last second",
        "planned, then unplanned",
    }


def test_index_stay_eligibility_and_configurable_readmission_window(spark):
    extract = make_readmission_extract(
        spark,
        [
            make_stay("died that day", "a", timestamp_at(-1), timestamp_at(0)),
            make_stay("died next day", "b", timestamp_at(-1), timestamp_at(0)),
            make_stay("just followed up", "c", timestamp_at(0), timestamp_at(1)),
            make_stay("last to count", "c", timestamp_at(969), timestamp_at(970)),
            make_stay("too recent", "c", timestamp_at(969), timestamp_at(970, 1)),
            make_stay("return", "c", timestamp_at(980), timestamp_at(981)),
            make_stay("unknown patient", "stranger", timestamp_at(0), timestamp_at(1)),
            make_stay("no patient", None, timestamp_at(0), timestamp_at(1)),
        ],
        patients=[
            patient("a", deathdate="2020-01-01"),
            patient("b", born=None, deathdate="2020-01-02"),
            patient("c", born="2000-12-31"),
        ],
    )
    assert collect_by_key(
        mart.readmission_outcomes(extract),
        "encounter_id",
        "age_at_admit",
        "readmitted_30d",
    ) == {
        "died next day": (None, False),
        "just followed up": (20, False),
        "last to count": (22, True),
    }
    recent_df = mart.recent_discharges(extract)
    assert set(collect_by_key(recent_df, "encounter_id", "patient_id")) == {
        "too recent",
        "return",
    }
    outcomes_7d_df = mart.readmission_outcomes(
        extract, Rules(readmission_window_days=7)
    )
    flags = collect_by_key(outcomes_7d_df, "encounter_id", "readmitted_30d")
    assert len(flags) == 5 and not any(flags.values())


def test_history_features_are_computed_as_of_admission(spark):
    encounters = [
        make_stay("index", "p", timestamp_at(0), timestamp_at(1)),
        make_stay("same instant", "p", timestamp_at(0), timestamp_at(2)),
        *[make_stay("a year ago, open", "p", timestamp_at(-365), None)] * 2,
        make_stay("too long ago", "p", timestamp_at(-365, -1), timestamp_at(-364)),
        make_stay(
            "planned", "p", timestamp_at(-9), timestamp_at(-8), description="Booked"
        ),
        make_visit("half a year ago", "p", timestamp_at(-180), "emergency"),
        make_visit("earlier still", "p", timestamp_at(-180, -1), "emergency"),
        make_visit("on the way in", "p", timestamp_at(0), "emergency"),
    ]
    active_meds = [
        (timestamp_at(0), None),
        (timestamp_at(-5), timestamp_at(0, 1)),
        (timestamp_at(-5), timestamp_at(0, 1)),
    ]
    inactive_meds = [
        (timestamp_at(-5), timestamp_at(0)),
        (timestamp_at(0, 1), None),
        (timestamp_at(5), timestamp_at(-5)),
        (None, timestamp_at(-1)),
    ]
    extract = make_readmission_extract(
        spark,
        encounters,
        medications=[
            {"patient": "p", "start": start, "stop": stop}
            for start, stop in active_meds + inactive_meds
        ],
        conditions=[
            {"patient": "p", "code": "dm", "start": "2020-01-01"},
            {"patient": "p", "code": "htn", "start": "2020-01-02"},
            {
                "patient": "p",
                "code": "lung",
                "start": "1999-01-01",
                "stop": "2000-01-01",
            },
        ],
    )
    row = mart.readmission_mart(extract).filter("encounter_id = 'index'").first()
    assert (row.prior_inpatient_365d, row.ed_visits_180d) == (2, 1)
    assert row.active_medications_at_admit == len(active_meds)
    assert (row.has_diabetes, row.has_hypertension, row.has_copd) == (True, False, True)


def test_episodes_merge_nested_and_adjacent_stays(spark):
    intervals = [(0, 10), (1, 2), (5, 6), (10, 12), (13, 13), (13, 14)]
    stays = [
        make_stay(f"e{n}", "p", timestamp_at(start), timestamp_at(stop))
        for n, (start, stop) in enumerate(intervals)
    ]
    episodes_df = journeys.stay_episodes(make_readmission_extract(spark, stays))
    assert collect_by_key(episodes_df, "started_at", "stays", "total_claim_cost") == {
        BASE_TIMESTAMP: (4, 0),
        BASE_TIMESTAMP + timedelta(days=13): (2, 0),
    }


@pytest.mark.parametrize(
    "max_inline", [500, 2], ids=["compiled into the plan", "joined"]
)
def test_codes_match_exactly_for_inlined_and_joined_lists(spark, max_inline):
    entries = [*CODE_LISTS, CODE_LISTS[0], {**CODE_LISTS[0], "category": "kidney's"}]
    code_lists = CodeLists(
        make_extract(spark, code_lists=entries).raw["code_lists"], max_inline
    )
    codes_df = literal_table(
        spark, zip(["dm", "DM", "dm ", "chemo", None]), "code string"
    )
    matched_df = code_lists.matching(codes_df, "code", CHRONIC_CONDITION)
    assert_same_rows(matched_df.collect(), [("dm", "diabetes"), ("dm", "kidney's")])
    tags_by_code = collect_by_key(
        code_lists.tag(codes_df, "code", "no such list", "found"), "code", "found"
    )
    assert list(tags_by_code.values()) == [None] * 5


def test_hot_code_is_distributed_across_partitions_without_broadcast(spark, skewed):
    code_lists = CodeLists(make_extract(spark).raw["code_lists"], max_inline=0)
    codes_df = spark.range(0, 4000, 1, 16).selectExpr(
        "if(id % 10 = 0, string(id), 'dm') AS code"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        tagged_df = code_lists.tag(codes_df, "code", CHRONIC_CONDITION, "found")
        assert (
            tagged_df.count(),
            tagged_df.filter("found = array('diabetes')").count(),
        ) == (4000, 3600)
        assert (
            largest_partition_share(
                code_lists.matching(codes_df, "code", CHRONIC_CONDITION)
            )
            < 0.7
        )


def test_standard_code_lists_match_known_diabetes_code(spark):
    codes_df = literal_table(spark, [("44054006",)], "code string")
    matched_df = CodeLists(standard_code_lists(spark)).matching(
        codes_df, "code", CHRONIC_CONDITION
    )
    assert matched_df.collect() == [("44054006", "diabetes")]
