"""Fit, score, save and load the logistic and gradient-boosted readmission models."""

import uuid
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from wardmetrics.risk.ensemble import Ensemble
from wardmetrics.risk.features import TrainingSet, standardization_exprs
from wardmetrics.sources import files

MAX_BINS = 255


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that predicts the only label seen, or null for an empty training set."""

    value: float | None

    @classmethod
    def of(cls, training_set: TrainingSet) -> "ConstantModel":
        """Create the model from a single-class or empty training set."""
        return cls(
            training_set.positives / training_set.size if training_set.size else None
        )

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the same score to every row."""
        return df.withColumn(output_col, lit(self.value).cast("double"))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic model. The coefficients apply to the standardized features."""

    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the readmission probability, or null if any feature is null."""
        scaled_exprs = standardization_exprs(self.features, self.means, self.scales)
        terms = " + ".join(
            f"{weight!r}D * {x}" for weight, x in zip(self.coefficients, scaled_exprs)
        )
        return df.withColumn(
            output_col, expr(f"1 / (1 + exp(-({self.intercept!r}D + {terms})))")
        )


@dataclass(frozen=True)
class BoostedModel:
    """Gradient-boosted trees fitted on unscaled features."""

    features: list[str]
    trees: GBTClassificationModel

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the readmission probability. All features must be non-null."""
        assembled_df = df.withColumn("features", array_to_vector(array(*self.features)))
        probability = vector_to_array(col("probability"))[1]
        return self.trees.transform(assembled_df).select(
            *df.columns, probability.alias(output_col)
        )


type Model = ConstantModel | LogisticModel | BoostedModel | Ensemble


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression on standardized features.

    Minimizes the total log loss plus ``penalty`` times half the sum of squared coefficients. If
    ``balanced`` is set, both classes get equal total weight; otherwise the scores sum to the
    observed number of positives.
    """

    name: ClassVar[str] = "logistic_regression"

    penalty: float = 1.0
    balanced: bool = True
    max_iterations: int = 1000

    def fit(self, training_set: TrainingSet) -> LogisticModel | ConstantModel:
        """Fit the model with distributed MLlib training."""
        if not training_set.has_both_labels:
            return ConstantModel.of(training_set)
        scaled_exprs = standardization_exprs(
            training_set.features, training_set.means, training_set.scales
        )
        train_df = training_set.examples.select(
            array_to_vector(expr(f"array({', '.join(scaled_exprs)})")).alias(
                "features"
            ),
            "label",
            (training_set.class_weight() if self.balanced else lit(1.0)).alias(
                "weight"
            ),
        )
        # MLlib divides the loss by the total weight, which equals the row count with or without
        # class weights.
        lr_model = LogisticRegression(
            weightCol="weight",
            regParam=self.penalty / training_set.size,
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-10,
        ).fit(train_df)
        return LogisticModel(
            list(training_set.features),
            training_set.means,
            training_set.scales,
            lr_model.coefficients.toArray().tolist(),
            lr_model.intercept,
        )


@dataclass(frozen=True)
class Boosting:
    """Class-weighted gradient-boosted trees with log loss.

    Always trains ``max_trees`` trees, with no early stopping at any data size. Each leaf contains
    at least ``min_leaf_stays`` stays.
    """

    name: ClassVar[str] = "gradient_boosting"

    max_depth: int = 3
    learning_rate: float = 0.05
    max_trees: int = 300
    min_leaf_stays: int = 20
    seed: int = 42

    def fit(self, training_set: TrainingSet) -> BoostedModel | ConstantModel:
        """Fit the model with distributed MLlib training."""
        if not training_set.has_both_labels:
            return ConstantModel.of(training_set)
        train_df = training_set.examples.select(
            array_to_vector(array(*training_set.features)).alias("features"),
            "label",
            training_set.class_weight().alias("weight"),
        )
        classifier = GBTClassifier(
            weightCol="weight",
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxIter=self.max_trees,
            maxBins=MAX_BINS,
            minInstancesPerNode=self.min_leaf_stays,
            seed=self.seed,
        )
        return BoostedModel(list(training_set.features), classifier.fit(train_df))


type Learner = Logistic | Boosting


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a fitted model, replacing any existing one. Previously saved trees are not deleted."""
    if isinstance(model, BoostedModel):
        fields = {"features": model.features, "trees": f"trees.{uuid.uuid4().hex}"}
        model.trees.save(f"{model_dir}/{fields['trees']}")
    else:
        fields = asdict(model)
    files.write_json(
        spark, f"{model_dir}/model.json", {"kind": type(model).__name__, **fields}
    )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model saved by ``save_model``."""
    fields = files.read_json(spark, f"{model_dir}/model.json")
    model_type = fields.pop("kind")
    if model_type == BoostedModel.__name__:
        trees = GBTClassificationModel.load(
            f"{model_dir}/{fields.pop('trees', 'trees')}"
        )
        return BoostedModel(trees=trees, **fields)
    if model_type == Ensemble.__name__:
        return Ensemble(**fields)
    return (
        LogisticModel(**fields)
        if model_type == LogisticModel.__name__
        else ConstantModel(**fields)
    )
