"""Ranking metrics for readmission risk scores.

Every function takes a materialized DataFrame with a 0/1 ``label`` and the names of its score
columns. Higher scores mean higher risk, and null scores are excluded. Stays are counted per
distinct score and cumulative sums are computed over range partitions, so the results are exact
without a single-partition sort.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    struct,
    try_divide,
    when,
)

from wardmetrics.functions.numbers import sum_or_zero
from wardmetrics.operators.frames import literal_table, explode_named_values
from wardmetrics.operators.running import running_totals, with_row_number
from wardmetrics.sources.scratch import checkpoint

# The error of an estimated ROC AUC is at most 1 / ESTIMATE_BINS + 2 * ESTIMATE_RANK_ERROR.
ESTIMATE_BINS = 400
ESTIMATE_RANK_ERROR = 0.001

_CUMULATIVE_COLUMNS = {"stays_so_far": "stays", "positives_so_far": "positives"}


def _unpivot_scores(
    df: DataFrame, score_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    score_exprs = {name: col(name).cast("double") for name in score_cols}
    unpivoted_df = df.select(
        "label", *id_cols, explode_named_values(score_exprs, "score_name", "score")
    )
    return unpivoted_df.filter(col("score").isNotNull())


def _counts_by_threshold(
    df: DataFrame, score_cols: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count ``stays`` and ``positives`` at each distinct value of each score."""
    return (
        _unpivot_scores(df, score_cols, *group_cols)
        .groupBy("score_name", *group_cols, "score")
        .agg(count("*").alias("stays"), F.sum("label").alias("positives"))
    )


def _cumulative_counts(
    df: DataFrame, score_cols: Sequence[str], *group_cols: str
) -> DataFrame:
    """Return ``_counts_by_threshold`` with running totals in descending score order."""
    counts_df = _counts_by_threshold(df, score_cols, *group_cols).withColumns(
        {k: col(v) for k, v in _CUMULATIVE_COLUMNS.items()}
    )
    aggregations = dict.fromkeys(_CUMULATIVE_COLUMNS, F.sum)
    return running_totals(
        counts_df, ["score_name", *group_cols], [desc("score")], aggregations
    )


def _roc_auc() -> Column:
    """Build the ROC AUC aggregate over cumulative counts.

    This is the fraction of positive-negative pairs ranked correctly, with ties counted as half.
    """
    return expr(
        "try_divide(sum((stays - positives) * (positives_so_far - positives / 2)), "
        "double(sum(positives)) * sum(stays - positives)) AS roc_auc"
    )


def _fill_missing_scores(
    metrics_df: DataFrame, score_cols: Sequence[str], *count_cols: str
) -> DataFrame:
    """Add a row for each score that has no non-null values, with ``count_cols`` set to 0."""
    score_names_df = literal_table(
        metrics_df.sparkSession, [(name,) for name in score_cols], "score_name string"
    )
    return score_names_df.join(broadcast(metrics_df), "score_name", "left").fillna(
        0, count_cols
    )


def _curve_area_aggregates() -> list[Column]:
    """Build the aggregates for total counts, ROC AUC and step-wise average precision."""
    precision = "positives_so_far / stays_so_far"
    return [
        F.sum("stays").alias("stays"),
        F.sum("positives").alias("readmissions"),
        _roc_auc(),
        expr(
            f"try_divide(sum({precision} * positives), sum(positives)) AS average_precision"
        ),
    ]


def curve_areas(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and average precision for each score, or null where undefined."""
    metrics_df = (
        _cumulative_counts(df, score_cols)
        .groupBy("score_name")
        .agg(*_curve_area_aggregates())
    )
    return _fill_missing_scores(metrics_df, score_cols, "stays", "readmissions")


def ranking_metrics(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute ``curve_areas`` plus the fraction of all positives in each score's top decile.

    Only stays tied at the top-decile cutoff are ranked individually, with ``encounter_id`` as the
    tiebreaker. Each broadcast DataFrame has one row per score.
    """
    totals_df = _unpivot_scores(df, score_cols).groupBy("score_name").count()
    remaining_slots = expr("greatest(count DIV 10, 1) - (stays_so_far - stays)")
    positives_above = expr("positives_so_far - positives")
    cutoff = struct(
        "score", remaining_slots.alias("places"), positives_above.alias("above")
    )
    summary_df = checkpoint(
        _cumulative_counts(df, score_cols)
        .join(broadcast(totals_df), "score_name")
        .groupBy("score_name")
        .agg(
            *_curve_area_aggregates(),
            F.max(when(remaining_slots.between(1, col("stays")), cutoff)).alias("edge"),
        )
    )
    cutoffs_df = broadcast(summary_df.select("score_name", "edge.*"))
    tied_df = _unpivot_scores(df, score_cols, "encounter_id").join(
        cutoffs_df, ["score_name", "score"]
    )
    tied_positives_captured = sum_or_zero(
        when(col("position") <= col("places"), col("label"))
    )
    captured_df = (
        with_row_number(tied_df, ["score_name"], [col("encounter_id")])
        .groupBy("score_name")
        .agg((F.max("above") + tied_positives_captured).alias("captured"))
    )
    metrics_df = (
        summary_df.join(broadcast(captured_df), "score_name")
        .withColumn("top_decile_capture", try_divide("captured", "readmissions"))
        .drop("edge", "captured")
    )
    return _fill_missing_scores(metrics_df, score_cols, "stays", "readmissions")


def fold_auc_range(
    df: DataFrame, score_cols: Sequence[str], fold_col: str
) -> DataFrame:
    """Compute each score's min and max ROC AUC across folds, skipping single-class folds."""
    auc_ranges_df = (
        _cumulative_counts(df, score_cols, fold_col)
        .groupBy("score_name", fold_col)
        .agg(_roc_auc())
        .groupBy("score_name")
        .agg(
            count("roc_auc").alias("folds_used"),
            count_if(col("roc_auc").isNull()).alias("folds_skipped"),
            F.min("roc_auc").alias("roc_auc_min"),
            F.max("roc_auc").alias("roc_auc_max"),
        )
    )
    return _fill_missing_scores(
        auc_ranges_df, score_cols, "folds_used", "folds_skipped"
    )


def estimated_roc_auc(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC from quantile bins, using two scans and without sorting the stays.

    Each bin edge gets its own bin, so a heavily tied value is never mixed with adjacent values.
    """
    scores_df = df.select("label", *(col(name).cast("double") for name in score_cols))
    probabilities = [step / ESTIMATE_BINS for step in range(ESTIMATE_BINS + 1)]
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *edges,
                *(math.nextafter(e, math.inf) for e in edges),
            }
        )
        for edges in scores_df.approxQuantile(
            list(score_cols), probabilities, ESTIMATE_RANK_ERROR
        )
    ]
    bin_to_score_col = {f"{name}_bin": name for name in score_cols}
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(score_cols),
        outputCols=list(bin_to_score_col),
    )
    binned_df = (
        bucketizer.transform(scores_df)
        .select("label", *bin_to_score_col)
        .withColumnsRenamed(bin_to_score_col)
    )
    cumulative_window = Window.partitionBy("score_name").orderBy(desc("score"))
    auc_df = (
        _counts_by_threshold(binned_df, score_cols)
        .withColumns(
            {
                name: F.sum(count_col).over(cumulative_window)
                for name, count_col in _CUMULATIVE_COLUMNS.items()
            }
        )
        .groupBy("score_name")
        .agg(F.sum("stays").alias("stays"), _roc_auc())
    )
    return _fill_missing_scores(auc_df, score_cols, "stays")


def decile_lift(scored_df: DataFrame) -> DataFrame:
    """Compute stays, mean ``score`` and readmissions per risk decile, highest risk first."""
    stays_df = scored_df.select("encounter_id", "label", "score")
    ranked_df = with_row_number(stays_df, [], [desc("score"), col("encounter_id")])
    deciles_df = (
        ranked_df.withColumn("size", stays_df.agg(count("*")).scalar())
        .groupBy(expr("int((10 * position + size - 1) DIV size)").alias("decile"))
        .agg(
            count("*").alias("stays"),
            avg("score").alias("mean_score"),
            F.sum("label").alias("readmissions"),
        )
    )
    # These unpartitioned windows cover only ten rows. The running minimum just corrects
    # floating-point differences between equal means.
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    readmissions = F.sum("readmissions")
    return deciles_df.withColumns(
        {
            "mean_score": F.min("mean_score").over(cumulative_window),
            "cumulative_capture": try_divide(
                readmissions.over(cumulative_window), readmissions.over(total_window)
            ),
        }
    )
