"""Test folds, metrics and models against reference implementations and held-out accuracy."""

import random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import collect_by_key, run_sql
from wardmetrics import Extract
from wardmetrics.definitions import load_definition
from wardmetrics.operators.frames import literal_table
from wardmetrics.plans.queries import risk_report
from wardmetrics.readmissions.mart import readmission_mart
from wardmetrics.risk import evaluation, folds, metrics, queries
from wardmetrics.risk.features import (
    ADMISSION_FEATURES,
    FEATURES,
    TrainingSet,
    modelling_rows,
)
from wardmetrics.risk.models import Boosting, Logistic, load_model, save_model
from wardmetrics.sources.scratch import checkpoint

SCORED_SCHEMA = "encounter_id string, label int, score double"


def fit_reference_logistic(train, features=FEATURES, balanced=True):
    """Fit L2 logistic regression by Newton's method; return coefficients and a scoring function."""
    values = train[list(features)]
    labels = train.label.to_numpy()
    means = values.mean()
    scales = values.std(ddof=0).replace(0, 1)

    def design_matrix(pdf):
        return np.c_[
            ((pdf[list(features)] - means) / scales).to_numpy(float), np.ones(len(pdf))
        ]

    x, beta = design_matrix(train), np.zeros(len(features) + 1)
    weights = (
        len(labels) / 2 / np.bincount(labels)[labels]
        if balanced
        else np.ones(len(labels))
    )
    penalty = np.diag([1.0] * len(features) + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(
            hessian, x.T @ (weights * (p - labels)) + penalty @ beta
        )
    return beta[:-1], lambda pdf: 1 / (1 + np.exp(-design_matrix(pdf) @ beta))


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def assert_scores(actual_df, stays_pdf, expected_scores):
    expected = dict(zip(stays_pdf.encounter_id, expected_scores))
    assert expected and collect_by_key(
        actual_df, "encounter_id", "score"
    ) == pytest.approx(expected, abs=1e-3)


def assert_balanced_folds(folds_pdf, stays_pdf):
    assert sorted(folds_pdf.encounter_id) == sorted(stays_pdf.encounter_id)
    assert folds_pdf.groupby("patient_id").fold.nunique().max() == 1
    for subset in (folds_pdf, folds_pdf[folds_pdf.label == 1]):
        tolerance = subset.patient_id.value_counts().max() + 0.01 * len(subset)
        assert (
            np.abs(np.bincount(subset.fold, minlength=5) - len(subset) / 5).max()
            <= tolerance
        )


@pytest.fixture(scope="module")
def stays(spark, large_dir):
    return modelling_rows(readmission_mart(Extract.read(spark, large_dir)))


@pytest.fixture(scope="module")
def all_stays(data_dir):
    """Return index stays and recent discharges with features computed by the reference SQL."""
    feature_tables = (
        "prior_visit_counts",
        "active_medication_count",
        "comorbidity_flags",
    )
    joins = " ".join(
        f"NATURAL JOIN ({load_definition(name)})" for name in feature_tables
    )
    sql = f"""SELECT *, gender = 'F' AS is_female, readmitted_30d::INTEGER AS label
              FROM ({load_definition("stay_outcomes")}) {joins}"""
    stays_pdf = run_sql(sql, data_dir).df().dropna(subset=list(FEATURES))
    return stays_pdf.astype(dict.fromkeys(FEATURES, float))


def test_logistic_model_matches_reference_solution(stays):
    stays_pdf = stays.toPandas()
    coefficients, predict = fit_reference_logistic(stays_pdf)
    model = Logistic().fit(TrainingSet(stays))
    assert model.coefficients == pytest.approx(coefficients, abs=1e-3)
    assert_scores(model.score(stays), stays_pdf, predict(stays_pdf))
    magnitudes = [
        abs(value) for value in evaluation.ranked_coefficients(model).values()
    ]
    assert magnitudes == sorted(magnitudes, reverse=True)


def test_constant_feature_has_zero_coefficient(stays):
    model = Logistic().fit(TrainingSet(stays.withColumn("has_copd", lit(0.1))))
    assert list(evaluation.ranked_coefficients(model).items())[-1] == ("has_copd", 0)


@pytest.mark.parametrize("learner", [Logistic(), Boosting()])
@pytest.mark.parametrize(
    ("kept", "score"), [("label = 0", 0), ("label = 1", 1), ("false", None)]
)
def test_single_class_or_empty_training_set_gives_constant_score(
    stays, learner, kept, score
):
    scored_df = learner.fit(TrainingSet(stays.where(kept))).score(stays)
    assert scored_df.select("score").distinct().collect() == [(score,)]


def test_boosted_model_trains_all_trees_fits_well_and_round_trips(
    spark, large_dir, stays, tmp_path, monkeypatch
):
    models, fit = [], Boosting.fit
    monkeypatch.setattr(
        Boosting, "fit", lambda *args: models.append(fit(*args)) or models[-1]
    )
    pdf = queries.boosted_risk_model(spark, large_dir).toPandas()
    (model,) = models
    assert model.trees.getNumTrees == 300 and model.trees.getMinInstancesPerNode() == 20
    assert dict(zip(pdf.encounter_id, pdf.label)) == collect_by_key(
        stays, "encounter_id", "label"
    )
    weights = 1 / pdf.groupby("label").label.transform("size")
    likelihood = np.where(pdf.label == 1, pdf.score, 1 - pdf.score)
    assert pairwise_auc(pdf.label, pdf.score) >= 0.75
    assert np.average(-np.log(likelihood), weights=weights) < 0.6
    assert 0.45 < np.average(pdf.score, weights=weights) < 0.55
    save_model(spark, model, str(tmp_path))
    assert_scores(load_model(spark, str(tmp_path)).score(stays), pdf, pdf.score)
    previous_files = set(tmp_path.rglob("*"))
    save_model(spark, model, str(tmp_path))
    assert previous_files < set(tmp_path.rglob("*"))
    assert load_model(spark, str(tmp_path)).trees.getNumTrees == 300


@pytest.fixture(scope="module")
def fold_scores(stays):
    return checkpoint(evaluation.out_of_fold_scores(stays))


@pytest.fixture
def scored_stays(stays, fold_scores, monkeypatch):
    """Return stays with out-of-fold scores, and patch the scores in so queries do not refit."""
    monkeypatch.setattr(
        evaluation, "out_of_fold_scores", Mock(return_value=fold_scores)
    )
    scores_pdf = fold_scores.drop("label", "patient_id").toPandas()
    return stays.toPandas().merge(
        scores_pdf, on="encounter_id", how="outer", validate="1:1"
    )


def test_report_metrics_match_out_of_fold_scores(spark, large_dir, scored_stays):
    pdf, expected = scored_stays, {}
    for model in evaluation.STANDARD_LEARNERS:
        fold_aucs = [
            pairwise_auc(group.label, group[model]) for _, group in pdf.groupby("fold")
        ]
        scores = pdf[model]
        precisions = [
            pdf.label[scores >= score].mean() for score in scores[pdf.label == 1]
        ]
        top_decile = pdf.sort_values([model, "encounter_id"], ascending=[False, True])[
            : len(pdf) // 10
        ]
        cohort_stats = (
            len(pdf),
            pdf.patient_id.nunique(),
            pdf.label.sum(),
            pdf.label.mean(),
        )
        aucs = (
            pairwise_auc(pdf.label, scores),
            np.mean(precisions),
            min(fold_aucs),
            max(fold_aucs),
        )
        capture_rate = top_decile.label.sum() / pdf.label.sum()
        expected[model] = pytest.approx(
            (*cohort_stats, *aucs, capture_rate), abs=5.1e-5
        )
    report_df = risk_report(spark, large_dir)
    assert collect_by_key(report_df, *report_df.columns) == expected


def test_out_of_fold_scores_are_unpivoted_by_model(spark, large_dir, scored_stays):
    actual_df = queries.out_of_fold_scores(spark, large_dir)
    models = list(evaluation.STANDARD_LEARNERS)
    id_columns = actual_df.columns[1:-1]
    expected_pdf = scored_stays.melt(id_columns, models, "model", "score")[
        actual_df.columns
    ]
    assert sorted(actual_df.collect()) == sorted(
        expected_pdf.itertuples(index=False, name=None)
    )


def test_out_of_fold_scores_are_predictive_without_leakage(scored_stays):
    pdf = scored_stays
    assert pdf.groupby("patient_id").fold.nunique().max() == 1
    for fold, held_out in pdf.groupby("fold"):
        _, predict = fit_reference_logistic(pdf[pdf.fold != fold])
        assert held_out[Logistic.name].to_numpy() == pytest.approx(
            predict(held_out), abs=1e-3
        )
    assert pairwise_auc(pdf.label, pdf[Logistic.name]) >= 0.7
    assert pairwise_auc(pdf.label, pdf[Boosting.name]) >= 0.7


def test_single_patient_is_scored_with_empty_training_set(stays):
    report = evaluation.evaluation_report(stays.withColumn("patient_id", lit("only")))
    assert report["patients"] == 1
    assert [stats["roc_auc_oof"] for stats in report["models"].values()] == [0.5, 0.5]


def test_tuning_ranks_candidates_and_saves_best_model(spark, large_dir, stays):
    grid = [Boosting(max_depth=1, max_trees=1), Logistic()]
    best, other = (
        queries.tune_risk_models(spark, large_dir, grid=grid).orderBy("rank").collect()
    )
    assert (best.model, best.penalty, best.is_best) == (Logistic.name, 1, True)
    assert (other.max_depth, other.is_best) == (1, False)
    assert best.roc_auc_oof > other.roc_auc_oof
    coefficients, _ = fit_reference_logistic(stays.toPandas())
    assert load_model(spark, best.model_path).coefficients == pytest.approx(
        coefficients, abs=1e-3
    )
    assert other.model_path is None
    assert {
        getattr(learner, "max_trees", 300) for learner in evaluation.TUNING_GRID
    } == {300}


def test_feature_importance_detects_synthetic_signal(
    spark, large_dir, stays, monkeypatch
):
    signal_df = stays.withColumn(
        "label", expr("int(is_female = 1 AND hash(encounter_id) > 0)")
    )
    monkeypatch.setattr(queries, "_modelling_rows", Mock(return_value=signal_df))
    monkeypatch.setattr(evaluation, "Boosting", lambda: Boosting(max_trees=30))
    importance_df = queries.boosted_feature_importance(spark, large_dir)
    ranked = importance_df.orderBy("importance_rank").collect()
    assert (ranked[0].feature, ranked[0].coefficient_rank) == ("is_female", 1)
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert {row.feature for row in ranked} == set(FEATURES)


def test_sample_extract_splits_into_balanced_folds(spark, data_dir, all_stays):
    folds_pdf = queries.stratified_group_folds(spark, data_dir).toPandas()
    assert_balanced_folds(folds_pdf, all_stays[all_stays.outcome == "index_stay"])


def test_fitted_scores_and_deciles_match_reference_solution(spark, data_dir, all_stays):
    index_stays = all_stays[all_stays.outcome == "index_stay"]
    scores = fit_reference_logistic(index_stays)[1](index_stays)
    assert_scores(queries.logistic_risk_model(spark, data_dir), index_stays, scores)
    deciles = queries.risk_decile_lift(spark, data_dir).orderBy("decile").toPandas()
    expected = np.cumsum(index_stays.label.to_numpy()[np.argsort(-scores)])[
        deciles.stays.cumsum() - 1
    ]
    assert (len(deciles), deciles.stays.sum()) == (10, len(index_stays)) and np.ptp(
        deciles.stays
    ) <= 1
    assert list(deciles.readmissions.cumsum()) == list(expected)


def test_coefficients_are_ranked_by_magnitude(spark, data_dir, all_stays):
    coefficients, _ = fit_reference_logistic(
        all_stays[all_stays.outcome == "index_stay"]
    )
    ranks = np.argsort(np.argsort(-np.abs(coefficients))) + 1
    actual_df = queries.logistic_coefficients(spark, data_dir)
    assert collect_by_key(actual_df, *actual_df.columns) == {
        name: pytest.approx(pair, abs=1e-3)
        for name, pair in zip(FEATURES, zip(coefficients, ranks))
    }


def test_approx_roc_auc_is_close_to_exact(spark, data_dir):
    exact = run_sql(load_definition("score_metrics"), data_dir).select(
        "score_name, stays, roc_auc"
    )
    actual_df = queries.approx_roc_auc(spark, data_dir)
    assert collect_by_key(actual_df, *actual_df.columns) == {
        row[0]: pytest.approx(row[1:], abs=0.005) for row in exact.fetchall()
    }


def test_recent_discharges_are_scored_by_model_trained_on_index_stays(
    spark, data_dir, all_stays
):
    _, predict = fit_reference_logistic(all_stays[all_stays.outcome == "index_stay"])
    recent = all_stays[all_stays.outcome == "short_follow_up"]
    assert_scores(
        queries.score_recent_discharges(spark, data_dir).dropna(),
        recent,
        predict(recent),
    )


def test_backtest_trains_only_on_outcomes_known_before_test_year(
    spark, data_dir, all_stays
):
    index_stays = all_stays[all_stays.outcome == "index_stay"]
    (year,) = max(run_sql(load_definition("measurement_years"), data_dir).fetchall())
    train_pdf = index_stays[
        (index_stays.discharged_at + pd.Timedelta(days=30)).dt.year < year
    ]
    _, predict = fit_reference_logistic(train_pdf, ADMISSION_FEATURES)
    test_pdf = index_stays[index_stays.discharge_year == year]
    assert_scores(
        queries.admission_time_backtest(spark, data_dir), test_pdf, predict(test_pdf)
    )


def test_expected_readmissions_match_unweighted_model(spark, data_dir, all_stays):
    index_stays = all_stays[all_stays.outcome == "index_stay"]
    _, predict = fit_reference_logistic(index_stays, balanced=False)
    expected = (
        index_stays.assign(p=predict(index_stays))
        .groupby(index_stays.organization_id.fillna(""))
        .p.sum()
    )
    actual_pdf = (
        queries.risk_adjusted_readmission(spark, data_dir).fillna("").toPandas()
    )
    by_organization = dict(zip(actual_pdf.organization_id, actual_pdf.expected))
    assert by_organization == pytest.approx(dict(expected), rel=1e-3)
    assert actual_pdf.expected.sum() == pytest.approx(
        actual_pdf.observed.sum(), rel=1e-3
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [(1, n % 7 == 0) for n in range(9000)],
        [(3000, 2500)] + [(1 + n % 6, n % 6 // 4) for n in range(3000)],
        [(400 if n % 5 == 0 else 30, n) for n in range(25)],
    ],
    ids=["single stays", "one giant patient", "sizes out of step with readmissions"],
)
def test_folds_are_balanced_and_independent_of_row_order(spark, monkeypatch, sizes):
    monkeypatch.setattr(folds, "PATIENTS_PER_PILE", 1000)
    stays_pdf = pd.DataFrame(
        [
            (f"{patient_id}/{n}", str(patient_id), int(n < readmissions))
            for patient_id, (stay_count, readmissions) in enumerate(sizes)
            for n in range(stay_count)
        ],
        columns=["encounter_id", "patient_id", "label"],
    )
    folds_pdf = folds.assign_folds(spark.createDataFrame(stays_pdf)).toPandas()
    assert_balanced_folds(folds_pdf, stays_pdf)
    reordered_df = folds.assign_folds(
        spark.createDataFrame(stays_pdf[::-1]).repartition(3)
    )
    assert collect_by_key(reordered_df, "encounter_id", "fold") == dict(
        zip(folds_pdf.encounter_id, folds_pdf.fold)
    )


def test_ranking_metrics_for_small_input_and_undefined_cases(spark):
    scored_df = literal_table(
        spark, zip("abcde", [0, 1, 0, 1, 0], [0.9, 0.8, 0.8, 0.4, 0.1]), SCORED_SCHEMA
    )
    edge_cases = {"negatives": expr("if(label = 0, 1, NULL)"), "absent": lit(None)}
    actual_df = metrics.ranking_metrics(
        scored_df.withColumns(edge_cases), ["score", *edge_cases]
    )
    assert collect_by_key(actual_df, *actual_df.columns) == {
        "score": pytest.approx((5, 2, 5 / 12, 5 / 12, 0)),
        "negatives": (3, 0, None, None, None),
        "absent": (0, 0, None, None, None),
    }


@pytest.mark.usefixtures("many_slices")
def test_metrics_across_slices_with_heavy_ties_and_outliers(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3001):
        score = rng.choice([2.0, rng.gauss(0, 1), -1e300, rng.random() / 1e9])
        rows.append((f"{i:04}", int(rng.random() < (0.6 if score > 0 else 0.2)), score))
    scored_df = literal_table(spark, rows, SCORED_SCHEMA)
    _, labels, scores = map(
        np.array, zip(*sorted(rows, key=lambda row: (-row[2], row[0])))
    )

    exact = metrics.ranking_metrics(scored_df, ["score"]).first()
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    assert exact.roc_auc == pytest.approx(pairwise_auc(labels, scores))
    assert exact.average_precision == pytest.approx(np.mean(precisions))
    assert exact.top_decile_capture == pytest.approx(labels[:300].sum() / labels.sum())

    estimate = metrics.estimated_roc_auc(scored_df, ["score"]).first()
    assert (estimate.stays, estimate.roc_auc) == (
        3001,
        pytest.approx(exact.roc_auc, abs=0.005),
    )

    deciles = -(-10 * np.arange(1, 3002) // 3001)
    lift_df = metrics.decile_lift(scored_df)
    assert collect_by_key(lift_df, *lift_df.columns) == {
        decile: pytest.approx(
            (
                (deciles == decile).sum(),
                scores[deciles == decile].mean(),
                labels[deciles == decile].sum(),
                labels[deciles <= decile].sum() / labels.sum(),
            )
        )
        for decile in range(1, 11)
    }
