"""Risk model queries on the extract in ``data_dir``, using the default rules."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardmetrics.operators.frames import literal_table, explode_named_values
from wardmetrics.readmissions.history import visit_changes, with_history
from wardmetrics.readmissions.mart import readmission_outcomes, readmission_mart
from wardmetrics.risk import applications, evaluation, features, metrics
from wardmetrics.risk.features import LABEL, TrainingSet
from wardmetrics.risk.folds import assign_folds
from wardmetrics.risk.models import Boosting, Learner, Logistic
from wardmetrics.sources.scratch import checkpoint
from wardmetrics.staging.extract import Extract

# Mart columns used as univariate baseline scores, which any model should outperform.
BASELINE_SCORES = (
    "age_at_admit",
    "length_of_stay_days",
    "prior_inpatient_365d",
    "total_claim_cost",
)


def _modelling_rows(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return features.modelling_rows(
        readmission_mart(Extract.read(spark, data_dir)), *extra
    )


def _labelled_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and labels of the modelling rows. Only age and gender can be null."""
    stays_df = readmission_outcomes(Extract.read(spark, data_dir)).dropna(
        subset=["age_at_admit", "gender"]
    )
    return stays_df.selectExpr("encounter_id", "patient_id", LABEL)


def _fitted_scores(learner: Learner, df: DataFrame) -> DataFrame:
    return (
        learner.fit(TrainingSet(df)).score(df).select("encounter_id", "label", "score")
    )


def _baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = Extract.read(spark, data_dir)
    stays_df = with_history(
        readmission_outcomes(extract), extract.hot_patients(), visit_changes(extract)
    )
    return checkpoint(
        stays_df.selectExpr("encounter_id", "discharge_year", LABEL, *BASELINE_SCORES)
    )


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve numeric features and the label for each index stay."""
    return features.risk_features(
        readmission_mart(Extract.read(spark, data_dir)), LABEL
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays and readmissions available for training, without fitting a model."""
    return evaluation.cohort_summary(_labelled_stays(spark, data_dir))


def stratified_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five folds, stratified by readmission label and grouped by patient."""
    return assign_folds(checkpoint(_labelled_stays(spark, data_dir)))


def scale_and_weight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features and add class weights, holding out the latest discharge year."""
    modelling_df = _modelling_rows(spark, data_dir, "discharge_year")
    latest_year = modelling_df.agg(F.max("discharge_year")).first()[0]
    return features.scale_and_weight(
        modelling_df, col("discharge_year") < lit(latest_year)
    )


def logistic_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample scores from the class-weighted logistic model."""
    return _fitted_scores(Logistic(), _modelling_rows(spark, data_dir))


def boosted_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample scores from the class-weighted boosted model."""
    return _fitted_scores(Boosting(), _modelling_rows(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logistic model's standardized coefficients by descending magnitude."""
    model = Logistic().fit(TrainingSet(_modelling_rows(spark, data_dir)))
    ranked = enumerate(evaluation.ranked_coefficients(model).items(), start=1)
    rows = [(feature, coefficient, rank) for rank, (feature, coefficient) in ranked]
    return literal_table(
        spark, rows, "feature string, coefficient double, magnitude_rank int"
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stay with each model, fitted on the folds that exclude the stay's patient."""
    score_exprs = {name: col(name) for name in evaluation.STANDARD_LEARNERS}
    return (
        evaluation.out_of_fold_scores(_modelling_rows(spark, data_dir))
        .select("*", explode_named_values(score_exprs, "model", "score"))
        .select("model", "encounter_id", "patient_id", "label", "fold", "score")
    )


def tune_risk_models(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    grid: Sequence[Learner] = evaluation.TUNING_GRID,
) -> DataFrame:
    """Grid-search penalties, tree depths and learning rates by cross-validated ROC AUC.

    The best model is saved to ``target``, which defaults to a new folder in the Spark warehouse.
    """
    if target is None:
        target = f"{spark.conf.get('spark.sql.warehouse.dir')}/risk_models/{uuid.uuid4().hex}"
    return evaluation.tune_hyperparameters(
        _modelling_rows(spark, data_dir), target, grid
    )


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's feature importances alongside the logistic coefficients."""
    return evaluation.feature_importance(_modelling_rows(spark, data_dir))


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and top-decile capture for the baseline scores."""
    return metrics.ranking_metrics(_baseline_rows(spark, data_dir), BASELINE_SCORES)


def fold_auc_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure baseline score stability as the ROC AUC range across discharge years."""
    baseline_df = _baseline_rows(spark, data_dir)
    return metrics.fold_auc_range(baseline_df, BASELINE_SCORES, "discharge_year")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the baseline scores' ROC AUC to within 0.005, without sorting the stays."""
    return metrics.estimated_roc_auc(_baseline_rows(spark, data_dir), BASELINE_SCORES)


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readmissions by risk decile to help size a follow-up programme."""
    return metrics.decile_lift(logistic_risk_model(spark, data_dir))


def score_recent_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score patients discharged too recently to have a known outcome."""
    return applications.score_recent_discharges(Extract.read(spark, data_dir))


def admission_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last complete year, training on earlier years with admission-time features only."""
    return applications.admission_time_backtest(Extract.read(spark, data_dir))


def risk_adjusted_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed-to-expected readmission ratio for each organization."""
    return applications.risk_adjusted_readmission(Extract.read(spark, data_dir))
