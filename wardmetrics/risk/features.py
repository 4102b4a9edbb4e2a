"""Model inputs: per-stay features and training sets with scaling statistics and class weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide, when

from wardmetrics.readmissions.history import (
    CONDITION_FLAGS,
    MEDICATION_COUNT,
    VISIT_COUNTS,
)
from wardmetrics.readmissions.mart import READMITTED
from wardmetrics.sources.scratch import checkpoint

FEATURES = (
    "age_at_admit",
    "is_female",
    "length_of_stay_days",
    *VISIT_COUNTS,
    MEDICATION_COUNT,
    *CONDITION_FLAGS,
)

# Length of stay is known only at discharge.
ADMISSION_FEATURES = tuple(name for name in FEATURES if name != "length_of_stay_days")

LABEL = f"int({READMITTED}) AS label"

# Training makes hundreds of short passes, so scheduling overhead would dominate smaller tasks.
MIN_ROWS_PER_TASK = 50_000


def risk_features(mart_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the IDs, the features cast to double and ``extra_exprs``. Nulls are not imputed."""
    derived_exprs = {"is_female": "gender = 'F'"}
    feature_exprs = (
        f"double({derived_exprs.get(name, name)}) AS {name}" for name in FEATURES
    )
    return mart_df.selectExpr(
        "encounter_id", "patient_id", *feature_exprs, *extra_exprs
    )


def modelling_rows(mart_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return labelled stays with no missing features, checkpointed because models reread them."""
    return checkpoint(
        risk_features(mart_df, LABEL, *extra_exprs).dropna(subset=FEATURES)
    )


class TrainingSet:
    """Labelled training data. Scaling statistics and class weights use only these rows."""

    def __init__(self, df: DataFrame, features: Sequence[str] = FEATURES) -> None:
        self._rows = df
        self.features = tuple(features)
        means_sql = ", ".join(
            f"if(min({f}) = max({f}), min({f}), avg({f}))" for f in features
        )
        scales_sql = ", ".join(
            f"if(min({f}) = max({f}), 1, stddev_pop({f}))" for f in features
        )
        self.size, self.positives, self.means, self.scales = df.selectExpr(
            "count(*)",
            "count_if(label = 1)",
            f"array({means_sql})",
            f"array({scales_sql})",
        ).collect()[0]

    @property
    def has_both_labels(self) -> bool:
        """Whether the data contains both positive and negative examples."""
        return 0 < self.positives < self.size

    @property
    def examples(self) -> DataFrame:
        """The feature and label columns, coalesced to avoid small partitions."""
        df = self._rows.select(*self.features, "label")
        return df.coalesce(self.size // MIN_ROWS_PER_TASK + 1)

    def class_weight(self) -> Column:
        """Return balanced row weights that sum to half the row count for each class present."""
        class_count = expr(
            f"if(label = 1, {self.positives}, {self.size - self.positives})"
        )
        return try_divide(lit(self.size / 2), class_count)


def standardization_exprs(
    features: Sequence[str],
    means: Sequence[float | None],
    scales: Sequence[float | None],
) -> list[str]:
    """Build ``(feature - mean) / scale`` SQL for each feature, or NULL if it has no statistics."""
    return [
        "double(NULL)" if mean is None else f"({name} - {mean!r}D) / {scale!r}D"
        for name, mean, scale in zip(features, means, scales, strict=True)
    ]


def scale_and_weight(df: DataFrame, is_training: Column) -> DataFrame:
    """Standardize all rows using training statistics and add class weights to the training rows."""
    df = df.withColumn("is_training", is_training)
    training_set = TrainingSet(df.filter("is_training"))
    scaled_exprs = standardization_exprs(
        training_set.features, training_set.means, training_set.scales
    )
    return df.select(
        "encounter_id",
        "is_training",
        "label",
        when(col("is_training"), training_set.class_weight()).alias("weight"),
        *(
            expr(f"{sql} AS {name}")
            for name, sql in zip(training_set.features, scaled_exprs)
        ),
    )
