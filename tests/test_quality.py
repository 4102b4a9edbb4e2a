"""Tests that each data quality check detects deliberately invalid rows."""

from tests.support import assert_same_rows, collect_by_key
from wardmetrics.operators.frames import literal_table
from wardmetrics.quality import checks, offenders


def test_failure_counts_for_each_column_check_type(spark):
    relations = {
        "child": literal_table(
            spark, zip(["a", "a", "a", "B", "B", "c", None, None]), "id string"
        ),
        "parent": literal_table(spark, zip(["a", "a", "b", None]), "id string"),
    }
    expected = {
        checks.unique("child", "id"): 2,
        checks.not_null("child", "id"): 2,
        checks.relationship("child", "id", "parent"): 3,
        checks.accepted_values("child", "id", ["a", "b", "c"]): 1,
        checks.relationship("parent", "id", "parent"): 0,
    }
    assert checks.count_failures(list(expected), relations) == expected


def test_checks_share_one_final_shuffle_and_pass_on_empty_input(spark, capsys):
    empty_df = (
        spark.range(8, numPartitions=2)
        .selectExpr("string(id) AS id")
        .filter("id = 'none'")
    )
    column_checks = [
        checks.unique("t", "id"),
        checks.not_null("t", "id"),
        checks.not_null("u", "id"),
    ]
    results_df = checks.run_checks(column_checks, {"t": empty_df, "u": empty_df})
    results_df.explain()
    assert capsys.readouterr().out.count("SinglePartition") == 1
    assert_same_rows(
        results_df.collect(),
        [(c.name, c.relation, "id", 0, True) for c in column_checks],
    )


def test_detects_measure_grain_and_numerator_violations(spark):
    measures_df = literal_table(
        spark,
        [
            ("full", 2020, 5, 5, "proportion"),
            ("visits", 2020, 9, 5, "per_1000"),
            ("over", 2020, 6, 5, "proportion"),
            ("over", 2020, 1, 5, "proportion"),
            ("over", 2021, 1, 5, "proportion"),
        ],
        "measure_id string, measurement_year int, numerator int, denominator int, rate_unit string",
    )
    assert_same_rows(
        offenders.find_measure_rule_violations(measures_df).collect(),
        [("measure_grain", "over", 2020, 2), ("numerator_bound", "over", 2020, 1)],
    )


def test_readmission_flag_requires_admission_within_window(spark):
    next_admissions = {
        "last second": "2020-01-31T00:00:00",
        "late": "2020-01-31T00:00:01",
        "at discharge": "2020-01-01T00:00:00",
        "never": None,
        "unflagged": None,
    }
    stays_df = literal_table(
        spark,
        [
            (encounter_id, "2020-01-01T00:00:00", ts)
            for encounter_id, ts in next_admissions.items()
        ],
        "encounter_id string, discharged_at timestamp_ntz, "
        "next_unplanned_admitted_at timestamp_ntz",
    )
    flags = [
        (encounter_id, encounter_id != "unflagged") for encounter_id in next_admissions
    ]
    mart_df = literal_table(spark, flags, "encounter_id string, readmitted_30d boolean")
    assert collect_by_key(
        offenders.find_invalid_readmissions(mart_df, stays_df, 30),
        "encounter_id",
        "problem",
    ) == {
        "late": "outside_window",
        "at discharge": "outside_window",
        "never": "no_admission",
    }
