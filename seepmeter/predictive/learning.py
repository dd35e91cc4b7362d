"""Train, score and evaluate regularised linear models over named feature columns.

Features are hashed, so there is no vocabulary to fit: free text, unseen categories and nulls are
all supported. String columns are categorical, and numeric columns should be roughly unit scale.

Identical examples are aggregated into one weighted example before fitting. This does not change
the result, and with low-cardinality features the cost per iteration barely grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from seepmeter.functions.arithmetic import or_zero, ratio
from seepmeter.plans.keyed import single_row_df, union_by_name
from seepmeter.plans.series import cumulative_window
from seepmeter.plans.staging import checkpoint, run_concurrently
from seepmeter.sources.tables import replace_table

NUM_HASHED_FEATURES = 2**14
MAX_ITERATIONS = 50
TOLERANCE = 1e-5
# The optimiser merges partial sums in nondeterministic order; rounding removes the resulting noise.
SCORE_DECIMALS = 6
ROC_DECIMALS = 4


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float = 5.0
) -> PipelineModel:
    """Fit a logistic regression on a binary label. Examples with a null label are ignored."""
    weighted_df = _aggregate_examples(
        examples, features, label, neutral_labels=[0.0, 1.0]
    )
    return _fit_pipeline(LogisticRegression(), weighted_df, features, penalty)


def fit_regressor(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float
) -> PipelineModel:
    """Fit a ridge regression on a label of roughly unit scale."""
    weighted_df = _aggregate_examples(
        examples, features, label, neutral_labels=[-1.0, 1.0]
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs"), weighted_df, features, penalty
    )


def with_score(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add a classifier's positive-class probability or a regressor's prediction as ``output_col``."""
    scored_df = model.transform(df)
    is_classifier = model.stages[-1].hasParam("probabilityCol")
    score = vector_to_array("probability")[1] if is_classifier else col("prediction")
    return scored_df.select(
        *df.columns, F.round(score, SCORE_DECIMALS).alias(output_col)
    )


def evaluate_classifier(
    scored_df: DataFrame, probability_col: str, label: str
) -> DataFrame:
    """Return one row of ranking and calibration metrics for a binary classifier.

    ROC AUC is computed from a histogram with a fixed number of bins.
    """
    y_true = col(label).cast("int")
    bins = (
        scored_df.where(y_true.isin(0, 1))
        .groupBy(F.round(probability_col, ROC_DECIMALS).alias("bin"))
        .agg(
            F.sum(y_true).alias("positives"),
            F.sum(1 - y_true).alias("negatives"),
            F.sum(probability_col).alias("expected"),
            F.sum((col(probability_col) - y_true) ** 2).alias("squared_error"),
        )
        .withColumn(
            "outranked",
            F.sum("negatives").over(cumulative_window("bin")) - col("negatives") / 2,
        )
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    row_count = positives + negatives
    pair_count = positives.cast("double") * negatives
    return bins.agg(
        or_zero(row_count).alias("labelled_rows"),
        ratio(F.sum(col("positives") * col("outranked")), pair_count).alias("roc_auc"),
        ratio(F.sum("expected"), row_count).alias("mean_probability"),
        ratio(positives, row_count).alias("observed_rate"),
        ratio(F.sum("squared_error"), row_count).alias("brier_score"),
    )


def save_model_outputs(
    model: PipelineModel,
    scores: DataFrame,
    probability_col: str,
    label: str,
    output_dir: str,
) -> DataFrame:
    """Write the model, its scores and their evaluation metrics, and return the saved scores."""

    def write_scores() -> DataFrame:
        saved_df = replace_table(scores, f"{output_dir}/scores")
        replace_table(
            evaluate_classifier(saved_df, probability_col, label),
            f"{output_dir}/quality",
        )
        return saved_df

    def write_model() -> None:
        model.write().overwrite().save(f"{output_dir}/model")

    return run_concurrently(scores.sparkSession, [write_scores, write_model])[0]


def _aggregate_examples(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    neutral_labels: list[float],
) -> DataFrame:
    """Count each distinct labelled example, adding one null-feature row per neutral label.

    The added rows smooth the intercept, so an empty or single-class training set can be fitted.
    """
    labelled_df = examples.select(*features, col(label).cast("double").alias("label"))
    neutral_df = single_row_df(examples.sparkSession).select(
        explode(lit(neutral_labels)).alias("label")
    )
    return (
        union_by_name([labelled_df.dropna(subset="label"), neutral_df])
        .groupBy(*features, "label")
        .count()
    )


def _fit_pipeline(
    estimator: Estimator,
    weighted_df: DataFrame,
    features: Sequence[str],
    penalty: float,
) -> PipelineModel:
    """Fit with ``penalty`` applied to the summed loss, so regularisation weakens with more data."""
    training_df = checkpoint(weighted_df)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator.setParams(
        weightCol="count",
        regParam=penalty / training_df.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return Pipeline(stages=[hasher, estimator]).fit(training_df)
