"""Test that cross-validated boosting shares data passes and fits the same trees as MLlib."""

import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from tests.support import collect_by_key
from wardmetrics.risk import evaluation, fold_boosting
from wardmetrics.risk.ensemble import get_node_indices
from wardmetrics.risk.features import FEATURES, TrainingSet
from wardmetrics.risk.models import Boosting, load_model
from wardmetrics.sources.scratch import checkpoint


@pytest.fixture(scope="module")
def stays(spark):
    """Return synthetic stays with more distinct lengths of stay than histogram bins."""
    rng, num_rows = np.random.default_rng(7), 1500
    pdf = pd.DataFrame(
        {name: rng.integers(0, 2, num_rows).astype(float) for name in FEATURES}
    )
    pdf["age_at_admit"] = rng.integers(18, 95, num_rows).astype(float)
    pdf["length_of_stay_days"] = rng.exponential(4, num_rows)
    pdf["has_copd"] = 0.0
    risk = pdf.age_at_admit / 300 + pdf.is_female * pdf.length_of_stay_days / 30
    pdf["label"] = (rng.random(num_rows) < risk).astype("int32")
    pdf["encounter_id"], pdf["patient_id"] = pdf.index.astype(str), (
        pdf.index // 2
    ).astype(str)
    return checkpoint(spark.createDataFrame(pdf).coalesce(2))


def count_spark_jobs(spark, action):
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(group_id))


def test_boosting_round_runs_one_job_per_level_for_all_folds_and_candidates(
    spark, stays
):
    def count_jobs(num_trees):
        learners = {
            f"depth_{depth}": Boosting(depth, max_trees=num_trees) for depth in (2, 3)
        }
        return count_spark_jobs(
            spark, lambda: evaluation.out_of_fold_scores(stays, learners)
        )

    assert count_jobs(12) - count_jobs(2) == pytest.approx(10 * 3, abs=3)


def test_histogram_aggregation_shuffles_only_above_collect_limit(stays, monkeypatch):
    monkeypatch.setattr(fold_boosting, "MIN_TASK_LOAD", 700)
    monkeypatch.setattr(fold_boosting, "MAX_TASK_LOAD", 700)
    shuffles, reduce_by_key = [], RDD.reduceByKey
    monkeypatch.setattr(
        RDD, "reduceByKey", lambda *args: shuffles.append(args) or reduce_by_key(*args)
    )

    def fit_and_score():
        training_set = TrainingSet(stays)
        learner = Boosting(max_trees=3)
        model = fold_boosting.fit_ensembles([training_set], [learner])[
            training_set, learner
        ]
        return collect_by_key(model.score(stays), "encounter_id", "score")

    baseline_scores = fit_and_score()
    assert not shuffles
    monkeypatch.setattr(fold_boosting, "MAX_COLLECTED_BYTES", 1000)
    assert fit_and_score() == pytest.approx(baseline_scores, abs=1e-12)
    assert len(shuffles) == 3 * 3


@pytest.mark.parametrize("depth", [0, 2, fold_boosting.MAX_SHARED_DEPTH - 1])
def test_joint_histograms_match_per_feature_counts_and_sums(depth):
    rng = np.random.default_rng(3)
    bins_per_feature = [2, 255, 1, 80, 2, 255, 9, 2, 30]
    num_rows = 2000
    bins = np.array(
        [rng.integers(0, num_bins, num_rows) for num_bins in bins_per_feature], np.uint8
    )
    labels = rng.integers(0, 2, num_rows, np.uint8)
    margins = rng.normal(size=num_rows)
    levels = [
        [(node, 1, 220 - 40 * level) for node in range(1 << level)]
        for level in range(depth)
    ]
    blocks = [
        (bins[:, idx], labels[idx], {0: margins[idx]})
        for idx in np.split(np.arange(num_rows), 2)
    ]
    ((_, actual),) = fold_boosting._compute_histograms(
        False, {0: ([], levels, bins_per_feature)}, blocks
    )

    signs = 2.0 * labels - 1
    expected = np.zeros((2, sum(bins_per_feature), 1 << depth, 2))
    for feature_bins, bin_offset in zip(bins, np.cumsum([0, *bins_per_feature])):
        indices = bin_offset + feature_bins, get_node_indices(bins, levels), labels
        np.add.at(expected[0], indices, 1)
        np.add.at(expected[1], indices, 4 * signs / (1 + np.exp(2 * signs * margins)))
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_out_of_fold_scores_match_separate_fits(stays, monkeypatch):
    monkeypatch.setattr(fold_boosting, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(fold_boosting, "ROUNDS_PER_CACHE", 3)
    learners = {
        "deep": Boosting(max_trees=8),
        "wide": Boosting(2, 0.1, 5, min_leaf_stays=350),
    }
    scores_df = checkpoint(evaluation.out_of_fold_scores(stays, learners))
    folds_df = checkpoint(
        stays.join(scores_df.select("encounter_id", "fold"), "encounter_id")
    )
    for fold in (0, 4):
        training_set = TrainingSet(folds_df.where(f"fold != {fold}"))
        for name, learner in learners.items():
            expected_df = learner.fit(training_set).score(
                folds_df.where(f"fold = {fold}")
            )
            actual = collect_by_key(
                scores_df.where(f"fold = {fold}"), "encounter_id", name
            )
            assert actual == pytest.approx(
                collect_by_key(expected_df, "encounter_id", "score"), abs=1e-9
            )


def test_fold_trained_on_single_class_predicts_that_class(stays):
    imbalanced_df = stays.withColumn("label", (stays.patient_id == "0").cast("int"))
    scores_pdf = evaluation.out_of_fold_scores(
        imbalanced_df, {"score": Boosting(max_trees=2)}
    ).toPandas()
    (fold,) = set(scores_pdf.fold[scores_pdf.label == 1])
    assert set(scores_pdf.score[scores_pdf.fold == fold]) == {0}
    assert (
        scores_pdf.score[scores_pdf.fold != fold]
        .between(0, 1, inclusive="neither")
        .all()
    )


def test_best_model_is_refitted_across_partitions_and_saved(
    spark, stays, tmp_path, monkeypatch
):
    monkeypatch.setattr(fold_boosting, "MIN_TASK_LOAD", 700)
    monkeypatch.setattr(fold_boosting, "MAX_TASK_LOAD", 700)
    learner = Boosting(max_trees=4)
    evaluation.tune_hyperparameters(stays, str(tmp_path), [learner])
    actual = collect_by_key(
        load_model(spark, str(tmp_path)).score(stays), "encounter_id", "score"
    )
    expected = collect_by_key(
        learner.fit(TrainingSet(stays)).score(stays), "encounter_id", "score"
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_evaluation_report_does_not_fit_boosted_models_separately(stays, monkeypatch):
    monkeypatch.setattr(
        Boosting, "fit", lambda *_: pytest.fail("A fold was fitted on its own")
    )
    report = evaluation.evaluation_report(stays, {Boosting.name: Boosting(max_trees=3)})
    assert report["index_stays"] == stays.count()
    assert report["models"][Boosting.name]["roc_auc_oof"] > 0.55
