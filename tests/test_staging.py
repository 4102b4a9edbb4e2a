"""Test type casting of the raw tables during staging."""

from datetime import date, datetime

import pytest

from tests.support import (
    collect_by_key,
    make_extract,
    patient,
    result,
    setting,
    make_stay,
    make_string_table,
)
from wardmetrics.staging.layouts import PATIENTS, PROCEDURES, MissingColumnError


def test_timestamp_parsing_ignores_time_zones(spark):
    # 02:30 on this day does not exist in the session's time zone (daylight saving gap).
    suffixes = ["Z", "", "-05:00", "+01:00", "+0530"]
    rows = [
        make_stay(f"e{suffix}", "p", f"2019-03-10T02:30:00{suffix}", "")
        for suffix in suffixes
    ]
    staged_df = make_extract(spark, encounters=rows).staged("encounters")
    actual = collect_by_key(staged_df, "encounter_id", "started_at", "ended_at")
    assert list(actual.values()) == [(datetime(2019, 3, 10, 2, 30), None)] * len(
        suffixes
    )


def test_other_iso_formats_preserve_precision(spark):
    expected = {
        "1931-01-02": datetime(1931, 1, 2),
        "2020-02-29 23:59": datetime(2020, 2, 29, 23, 59),
        "2020-01-01T00:00:00.25Z": datetime(2020, 1, 1, 0, 0, 0, 250_000),
    }
    extract = make_extract(
        spark, encounters=[make_stay(text, "p", text, None) for text in expected]
    )
    assert (
        collect_by_key(extract.staged("encounters"), "encounter_id", "started_at")
        == expected
    )


def test_unparseable_numeric_observations_are_kept_as_null(spark):
    expected = {" 7.1 ": 7.1, "+7.1": 7.1, "71E-1": 7.1, ".5": 0.5, "-3": -3.0}
    expected |= dict.fromkeys(
        ["n/a", ">14.0", "7,2", "NaN", "Infinity", "7d", "0x1p3", " "]
    )
    expected |= dict.fromkeys(["1e999", "-1e999"])
    rows = [result(text, "2020-01-01T00:00:00Z", "x", text) for text in expected]
    rows += [
        {**result("other", "never", "x", "1"), "type": value_type}
        for value_type in ("Numeric", None)
    ]
    staged_df = make_extract(spark, observations=rows).staged("observations")
    assert collect_by_key(staged_df, "patient_id", "value_numeric") == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("table", "row"),
    [
        # These values are intentionally malformed.
        ("patients", patient("p", born="1960-13-01")),
        ("patients", patient("p", born="1960")),
        ("encounters", make_stay("e", "p", "2019-02-30T09:15:00Z", None)),
        ("encounters", make_stay("e", "p", None, None, total_claim_cost="1,204.50")),
        ("encounters", make_stay("e", "p", "2019-3-10T2:30:00.1Z", None)),
        ("encounters", make_stay("e", "p", None, "12019-03-10T2:30:00Z")),
        ("encounters", make_stay("e", "p", None, "0000-03-10T02:30:00Z")),
        ("encounters", make_stay("e", "p", None, None, total_claim_cost="1e999")),
        ("conditions", {"stop": "soon"}),
        ("observations", result("p", "12345", "x", "1")),
        ("medications", {"dispenses": "2.5"}),
        ("procedures", {"start": "2019-01-01T10:00:00 EST"}),
    ],
)
def test_unparseable_value_fails_job(spark, table, row, ansi):
    with (
        setting(spark, "spark.sql.ansi.enabled", ansi),
        pytest.raises(Exception, match="Unreadable"),
    ):
        make_extract(spark, **{table: [row]}).staged(table).collect()


def test_procedure_timestamp_column_is_resolved_per_table(spark):
    def get_performed_at(*time_columns):
        columns = ["PATIENT", "Encounter", "code", "description", *time_columns]
        raw_df = spark.createDataFrame(
            make_string_table(columns, [{"DATE": "2011-01-01T08:00:00Z"}])
        )
        return PROCEDURES.stage(raw_df).first().performed_at

    with setting(spark, "spark.sql.caseSensitive", "true"):
        assert get_performed_at("DATE") == datetime(2011, 1, 1, 8)
        assert get_performed_at("DATE", "Start") is None


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="birthdate"):
        PATIENTS.stage(spark.createDataFrame(make_string_table(["id"], [])))


def test_only_empty_strings_become_null(spark):
    extract = make_extract(
        spark, patients=[patient(" P ", deathdate="", race="", county=" ")] * 2
    )
    expected = (" P ", date(1960, 6, 15), None, "F", None, None, None, " ")
    assert extract.staged("patients").collect() == [expected] * 2
    assert extract.patients().collect() == [expected]
