"""Patient-grouped cross-validation, hyperparameter tuning and feature importance."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmetrics.concurrency import map_concurrently, run_concurrently
from wardmetrics.operators.frames import literal_table, union_all
from wardmetrics.risk import metrics
from wardmetrics.risk.features import FEATURES, TrainingSet
from wardmetrics.risk.fold_boosting import can_share_passes, fit_ensembles
from wardmetrics.risk.folds import FOLDS, SEED, assign_folds
from wardmetrics.risk.models import (
    Boosting,
    ConstantModel,
    Learner,
    Logistic,
    Model,
    save_model,
)
from wardmetrics.sources.scratch import checkpoint

STANDARD_LEARNERS: Mapping[str, Learner] = {
    Logistic.name: Logistic(),
    Boosting.name: Boosting(),
}

TUNING_GRID: Sequence[Learner] = (
    *(Logistic(penalty) for penalty in (1.0, 100.0, 10_000.0)),
    *(Boosting(depth, rate) for depth, rate in product((2, 3), (0.05, 0.1))),
)

REPORT_DECIMALS = 4
_COHORT_FIELDS = ("index_stays", "patients", "readmissions", "base_rate")
_COHORT_SCHEMA = (
    "index_stays bigint, patients bigint, readmissions bigint, base_rate double"
)

# Maps each report metric name to its source column in the ``metrics`` output.
REPORT_METRICS = {
    "roc_auc_oof": "roc_auc",
    "pr_auc_oof": "average_precision",
    "roc_auc_fold_min": "roc_auc_min",
    "roc_auc_fold_max": "roc_auc_max",
    "top_decile_capture": "top_decile_capture",
}


def _fit_all(learners: Sequence[Learner], training_set: TrainingSet) -> list[Model]:
    if not training_set.size:
        return [ConstantModel(0.5)] * len(learners)
    return map_concurrently(lambda learner: learner.fit(training_set), learners)


def out_of_fold_scores(
    df: DataFrame, learners: Mapping[str, Learner] = STANDARD_LEARNERS
) -> DataFrame:
    """Return the ``fold`` and one score column per learner for each row of ``modelling_rows``.

    Scaling, class weights and model fitting use only the other folds.
    """
    folds_df = checkpoint(assign_folds(df))

    def build_training_set(fold: int) -> TrainingSet:
        holdout_df = folds_df.filter(col("fold") == fold)
        train_df = folds_df.filter(col("fold") != fold)
        # Use an empty training set to skip fitting when the fold has no rows to score.
        return TrainingSet(holdout_df if holdout_df.isEmpty() else train_df)

    def fit_standalone_models(training_set: TrainingSet) -> dict[Learner, Model]:
        has_both_labels = training_set.has_both_labels
        standalone_learners = [
            learner
            for learner in learners.values()
            if not (has_both_labels and can_share_passes(learner))
        ]
        return dict(
            zip(standalone_learners, _fit_all(standalone_learners, training_set))
        )

    training_sets = map_concurrently(build_training_set, range(FOLDS))
    boosted_models, standalone_models = run_concurrently(
        lambda: fit_ensembles(training_sets, learners.values()),
        lambda: map_concurrently(fit_standalone_models, training_sets),
    )

    def score_fold(fold: int) -> DataFrame:
        holdout_df = folds_df.filter(col("fold") == fold)
        for name, learner in learners.items():
            model = (
                boosted_models.get((training_sets[fold], learner))
                or standalone_models[fold][learner]
            )
            holdout_df = model.score(holdout_df, name)
        return holdout_df.select(
            "encounter_id", "patient_id", "label", "fold", *learners
        )

    return union_all(map_concurrently(score_fold, range(FOLDS)))


def ranked_coefficients(model: Model) -> dict[str, float]:
    """Return rounded logistic coefficients by descending magnitude; empty for a constant model."""
    if isinstance(model, ConstantModel):
        return {}
    rounded = [_round_for_report(coefficient) for coefficient in model.coefficients]
    return dict(sorted(zip(model.features, rounded), key=lambda entry: -abs(entry[1])))


def _round_for_report(value: float | None) -> float | None:
    """Round to ``REPORT_DECIMALS`` places. Adding zero normalizes -0.0 to 0.0."""
    return None if value is None else round(value, REPORT_DECIMALS) + 0.0


def cohort_summary(df: DataFrame) -> DataFrame:
    """Summarize ``modelling_rows`` in one row: stay, patient and readmission counts and base rate."""
    count_exprs = ("count(*)", "count(DISTINCT patient_id)", "count_if(label = 1)")
    num_stays, num_patients, num_readmissions = df.selectExpr(*count_exprs).first()
    summary = (
        num_stays,
        num_patients,
        num_readmissions,
        _round_for_report(num_readmissions / num_stays if num_stays else None),
    )
    return literal_table(df.sparkSession, [summary], _COHORT_SCHEMA)


def evaluation_report(
    df: DataFrame, learners: Mapping[str, Learner] = STANDARD_LEARNERS
) -> dict[str, Any]:
    """Report the cohort summary, pooled out-of-fold metrics per model and logistic coefficients."""
    scores_df = checkpoint(out_of_fold_scores(df, learners))
    cohort, pooled_metrics, fold_auc_ranges, logistic_model = run_concurrently(
        lambda: cohort_summary(df).first(),
        lambda: metrics.ranking_metrics(scores_df, list(learners)).collect(),
        lambda: metrics.fold_auc_range(scores_df, list(learners), "fold").collect(),
        lambda: Logistic().fit(TrainingSet(df)),
    )
    metrics_by_model: dict[str, dict] = {name: {} for name in learners}
    for row in (*pooled_metrics, *fold_auc_ranges):
        metrics_by_model[row.score_name] |= row.asDict()
    return {
        **cohort.asDict(),
        "evaluation": f"Out-of-fold scores from {FOLDS} stratified folds by patient, seed {SEED}",
        "features": list(FEATURES),
        "models": {
            name: {
                metric: _round_for_report(model_metrics[column])
                for metric, column in REPORT_METRICS.items()
            }
            for name, model_metrics in metrics_by_model.items()
        },
        "logistic_coefficients": ranked_coefficients(logistic_model),
    }


def report_table(spark: SparkSession, report: Mapping[str, Any]) -> DataFrame:
    """Convert an ``evaluation_report`` to a DataFrame with one row per model."""
    cohort = [report[field] for field in _COHORT_FIELDS]
    models = report["models"].items()
    return literal_table(
        spark,
        [
            (name, *cohort, *(model_metrics[metric] for metric in REPORT_METRICS))
            for name, model_metrics in models
        ],
        ", ".join(
            [
                "model string",
                _COHORT_SCHEMA,
                *(f"{name} double" for name in REPORT_METRICS),
            ]
        ),
    )


def tune_hyperparameters(
    df: DataFrame, best_model_dir: str, grid: Sequence[Learner] = TUNING_GRID
) -> DataFrame:
    """Rank the candidates by out-of-fold ROC AUC on shared folds and save the best model.

    The best model is refitted on all rows before saving. Its ``model_path`` column holds the
    directory to pass to ``load_model``. Ties are broken by grid order.
    """
    spark = df.sparkSession
    candidates = {f"candidate_{idx}": learner for idx, learner in enumerate(grid)}
    scores_df = out_of_fold_scores(df, candidates)
    metrics_by_candidate = {
        row.score_name: row
        for row in metrics.curve_areas(scores_df, list(candidates)).collect()
    }
    ranking = sorted(
        candidates, key=lambda name: -(metrics_by_candidate[name].roc_auc or 0)
    )
    best_learner = candidates[ranking[0]]
    training_set = TrainingSet(df)
    best_model = fit_ensembles([training_set], [best_learner]).get(
        (training_set, best_learner)
    ) or best_learner.fit(training_set)
    save_model(spark, best_model, best_model_dir)

    def build_result_row(rank: int, name: str) -> tuple:
        learner = candidates[name]
        model_metrics = metrics_by_candidate[name]
        hyperparameters = map(
            vars(learner).get, ("penalty", "max_depth", "learning_rate")
        )
        rank_fields = rank, rank == 1, best_model_dir if rank == 1 else None
        return (
            learner.name,
            *hyperparameters,
            model_metrics.roc_auc,
            model_metrics.average_precision,
            *rank_fields,
        )

    return literal_table(
        spark,
        [build_result_row(rank, name) for rank, name in enumerate(ranking, start=1)],
        "model string, penalty double, max_depth int, learning_rate double, "
        "roc_auc_oof double, pr_auc_oof double, rank int, is_best boolean, model_path string",
    )


def feature_importance(df: DataFrame) -> DataFrame:
    """Rank features by normalized gain in the boosted trees, alongside logistic coefficients."""
    spark = df.sparkSession
    training_set = TrainingSet(df)
    ranked_features = []
    if training_set.has_both_labels:
        logistic_model, boosted_model = _fit_all([Logistic(), Boosting()], training_set)
        coefficients = ranked_coefficients(logistic_model)
        gains = dict(
            zip(
                boosted_model.features,
                boosted_model.trees.featureImportances.toArray().tolist(),
            )
        )
        ranked_features = [
            (
                name,
                gains[name],
                rank,
                coefficients[name],
                list(coefficients).index(name) + 1,
            )
            for rank, name in enumerate(
                sorted(gains, key=lambda name: -gains[name]), start=1
            )
        ]
    return literal_table(
        spark,
        ranked_features,
        "feature string, importance double, importance_rank int, "
        "logistic_coefficient double, coefficient_rank int",
    )
