"""Applications of the logistic model: follow-up lists, backtesting and case-mix adjustment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when, year

from wardmetrics.functions.times import days
from wardmetrics.readmissions.mart import readmission_mart, recent_discharges
from wardmetrics.risk.features import (
    ADMISSION_FEATURES,
    FEATURES,
    TrainingSet,
    modelling_rows,
    risk_features,
)
from wardmetrics.risk.models import Logistic
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.staging.extract import Extract


def score_recent_discharges(
    extract: Extract, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score stays with an open readmission window, using a model trained on the index stays."""
    model = Logistic().fit(
        TrainingSet(modelling_rows(readmission_mart(extract, rules)))
    )
    recent_df = risk_features(recent_discharges(extract, rules), "discharged_at")
    has_all_features = expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))
    score = when(has_all_features, col("score")).alias("score")
    return model.score(recent_df).select(
        "encounter_id", "patient_id", "discharged_at", score
    )


def admission_time_backtest(
    extract: Extract, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest on the last complete year, using only features available at admission.

    The model is trained only on stays whose readmission window closed before that year began.
    """
    labelled_df = modelling_rows(readmission_mart(extract, rules), "discharged_at")
    test_year = lit(max(extract.period.measurement_years(rules), default=None))
    window_end = col("discharged_at") + days(rules.readmission_window_days)
    training_set = TrainingSet(
        labelled_df.filter(year(window_end) < test_year), ADMISSION_FEATURES
    )
    test_df = labelled_df.filter(year("discharged_at") == test_year)
    return (
        Logistic()
        .fit(training_set)
        .score(test_df)
        .select("encounter_id", "label", "score")
    )


def risk_adjusted_readmission(
    extract: Extract, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each organization's risk-adjusted ratio of observed to expected readmissions."""
    labelled_df = modelling_rows(
        readmission_mart(extract, rules, "organization_id"), "organization_id"
    )
    model = Logistic(balanced=False).fit(TrainingSet(labelled_df))
    return (
        model.score(labelled_df)
        .groupBy("organization_id")
        .agg(
            count("*").alias("index_stays"),
            F.sum("label").alias("observed"),
            F.sum("score").alias("expected"),
        )
        .withColumn("ratio", try_divide("observed", "expected"))
    )
