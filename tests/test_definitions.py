"""Test that every query with an exact result matches its reference SQL definition."""

import inspect
from pathlib import Path

import pytest

from tests.support import assert_matches_definition
from wardmetrics.deliveries import queries as deliveries
from wardmetrics.measures import queries as measures
from wardmetrics.plans import queries as plans
from wardmetrics.quality import queries as quality
from wardmetrics.readmissions import queries as readmissions
from wardmetrics.revisions import queries as revisions
from wardmetrics.risk import queries as risk
from wardmetrics.staging import queries as staging


def get_functions_with_sql_definitions(*modules):
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if (Path(module.__file__).parent / "sql" / f"{name}.sql").exists()
    ]


@pytest.mark.parametrize(
    "query",
    get_functions_with_sql_definitions(
        staging, deliveries, readmissions, measures, quality, risk, revisions, plans
    ),
)
def test_matches_sql_on_sample_extract(spark, data_dir, query):
    assert_matches_definition(query(spark, data_dir), query.__name__, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        *get_functions_with_sql_definitions(readmissions, revisions),
        plans.readmission_mart,
        plans.quality_measures,
        measures.measures_by_demographics,
        measures.care_gap_list,
        measures.latest_hba1c,
        measures.latest_bp,
        quality.check_encounter_links,
        risk.score_metrics,
    ],
)
def test_matches_sql_on_ties_nulls_and_window_boundaries(spark, awkward_dir, query):
    assert_matches_definition(query(spark, awkward_dir), query.__name__, awkward_dir)


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize(
    "query",
    [
        plans.readmission_mart,
        readmissions.readmission_pairs,
        readmissions.readmission_chains,
        readmissions.stay_episodes,
        readmissions.index_stay_funnel,
        readmissions.code_list_impact,
        measures.measures_by_demographics,
        revisions.refresh_readmission_mart,
    ],
)
def test_matches_sql_with_hot_keys_split_across_tasks(spark, awkward_dir, query):
    assert_matches_definition(query(spark, awkward_dir), query.__name__, awkward_dir)
