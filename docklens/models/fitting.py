"""Helpers to fit Spark ML models, score them as column expressions and evaluate them."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# Enough regularization to keep the weights finite when a feature is constant or collinear.
_REG_PARAM = 1e-4


def to_feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*[F.col(name).cast("double") for name in features]))


def weighted_sum(
    weights: Sequence[float], features: Sequence[str], intercept: float = 0.0
) -> Column:
    """Return ``intercept`` plus the dot product of the weights and features."""
    terms = [
        f"{float(weight)!r}D * double(`{name}`)"
        for weight, name in zip(weights, features, strict=True)
    ]
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def _build_training_data(
    df: DataFrame, label: Column, features: Sequence[str]
) -> DataFrame:
    return df.select(
        label.cast("double").alias("label"),
        to_feature_vector(features).alias("features"),
    )


def fit_linear(df: DataFrame, label: Column, features: Sequence[str]) -> Column:
    """Fit least squares in one pass and return the prediction column, or 0 if ``df`` is empty."""
    if df.isEmpty():
        return F.lit(0.0)
    estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
    model = estimator.fit(_build_training_data(df, label, features))
    return weighted_sum(model.coefficients.toArray(), features, model.intercept)


def fit_logistic(df: DataFrame, label: Column, features: Sequence[str]) -> Column:
    """Fit a logistic regression on a boolean ``label`` and return the probability column.

    Falls back to a Laplace-smoothed constant unless both classes are present.
    """
    row_count, positives = df.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, row_count):
        return F.lit((positives + 1) / (row_count + 2))
    estimator = LogisticRegression(
        regParam=max(_REG_PARAM, 1 / row_count), maxIter=40, tol=1e-4
    )
    model = estimator.fit(_build_training_data(df, label, features))
    return 1 / (
        1
        + F.exp(-weighted_sum(model.coefficients.toArray(), features, model.intercept))
    )


def leave_one_out_mean(
    value: Column, window: WindowSpec, prior: Column, prior_weight: float
) -> Column:
    """Return the mean of the other rows' non-null values in ``window``, shrunk toward ``prior``.

    Excluding the current row prevents its label from leaking into its features.
    """
    other_sum = F.coalesce(F.sum(value).over(window), F.lit(0)) - F.coalesce(
        value, F.lit(0)
    )
    other_count = F.count(value).over(window) - value.isNotNull().cast("int")
    return (other_sum + prior * prior_weight) / (other_count + prior_weight)


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def evaluate_regression(
    df: DataFrame, label_col: str, *prediction_cols: str
) -> dict[str, float]:
    """Return the RMSE of each prediction column over the rows with a non-null label."""
    rmse_exprs = [
        root_mean_square(F.col(name) - F.col(label_col)).alias(name)
        for name in prediction_cols
    ]
    rmse_by_column = df.agg(*rmse_exprs).first().asDict()
    return {
        name: math.nan if rmse is None else rmse
        for name, rmse in rmse_by_column.items()
    }


def evaluate_classifier(
    df: DataFrame, label_col: str, probability_col: str = "risk"
) -> dict[str, float]:
    """Return the ROC AUC and the Brier scores of the model and of the best constant predictor.

    Probabilities are binned to four decimal places, so the ROC curve uses at most 10,001 bins.
    """
    label = F.col(label_col)
    bins = df.groupBy(F.rint(F.col(probability_col) * 10_000)).agg(
        F.count_if(label),
        F.count_if(~label),
        F.sum(F.pow(F.col(probability_col) - label.cast("int"), 2)),
    )
    _, positives, negatives, squared_errors = (
        np.array(sorted(bins.collect())).reshape(-1, 4).T
    )
    concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)
    total_pairs = positives.sum() * negatives.sum()
    row_count = (positives + negatives).sum() or math.nan
    return {
        "auc": float(concordant_pairs / (total_pairs or math.nan)),
        "squared_error": float(squared_errors.sum() / row_count),
        "constant_squared_error": float(total_pairs / row_count / row_count),
    }
