"""Quality classifier using Friedman's regularised quadratic discriminant over text statistics.

Each class is modelled as a Gaussian over transformed counts. Spark aggregates the moments of all
labelled documents, so fitting needs no sampling and collects only two rows. Scoring is a single
column expression.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.llm.rows import row_struct, with_label
from docklens.llm.text_counts import SHARES, text_counts
from docklens.sources.scratch import materialize

THRESHOLD = 0.3
FOLDS = 5

# Keeps the covariance invertible when a class has one example or a feature is constant.
_MIN_VARIANCE = 1e-4
# Smooth as if this much plain prose were appended, so short texts cannot produce extreme ratios.
_SMOOTHING_PSEUDOCOUNTS = {"n_words": 25, "word_chars": 125, "n_lines": 5}
_NUM_FEATURES = 2 + len(SHARES)


def statistics(counts: Column) -> Column:
    """Build features from log sizes and square-root ratios, which are more Gaussian than counts."""
    smoothed = {
        name: counts[name] + pseudocount
        for name, pseudocount in _SMOOTHING_PSEUDOCOUNTS.items()
    }
    sqrt_ratios = [
        F.sqrt(counts[numerator] / smoothed[denominator])
        for numerator, denominator in SHARES.values()
    ]
    return F.array(
        F.log(smoothed["n_words"]),
        F.log(smoothed["word_chars"] / smoothed["n_words"]),
        *sqrt_ratios
    )


@dataclass(frozen=True)
class Gaussian:
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: Column) -> Column:
        """Return the log density up to a constant: -(Mahalanobis^2 + log determinant) / 2."""
        centred = [
            features[axis] - mean for axis, mean in enumerate(self.mean.tolist())
        ]
        whitened = [
            sum(value * weight for value, weight in zip(centred, row[: axis + 1]))
            for axis, row in enumerate(np.linalg.inv(self.cholesky).tolist())
        ]
        squared_distance = sum(F.pow(value, 2) for value in whitened)
        return -0.5 * squared_distance - float(np.log(self.cholesky.diagonal()).sum())


@dataclass(frozen=True)
class Discriminant:
    """Fitted model: the prior log odds of label 1, and a Gaussian per label if both were seen."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...] = ()

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array built by ``statistics``."""
        log_odds = F.lit(self.prior_log_odds)
        if self.classes:
            negative, positive = self.classes
            log_odds += positive.log_density(features) - negative.log_density(features)
        return 1 / (1 + F.exp(-log_odds))


def fit_discriminant(
    examples: DataFrame, pooling: float = 0.8, shrinkage: float = 0.1
) -> Discriminant:
    """Fit the model on the ``statistics`` and ``label`` columns.

    Each class covariance is blended with the pooled within-class covariance by ``pooling``, then
    shrunk by ``shrinkage`` towards a covariance that is spherical when each feature is scaled by
    its overall standard deviation.
    """
    features = F.col("statistics")
    upper_indices = np.triu_indices(_NUM_FEATURES)
    products = [
        features[i] * features[j]
        for i, j in combinations_with_replacement(range(_NUM_FEATURES), 2)
    ]
    moments = examples.groupBy("label").agg(
        F.count("*").alias("size"),
        F.array(*[F.avg(features[axis]) for axis in range(_NUM_FEATURES)]).alias(
            "mean"
        ),
        F.array(*map(F.avg, products)).alias("products"),
    )
    sizes = np.zeros(2)
    means = np.zeros((2, _NUM_FEATURES))
    covariances = np.zeros((2, _NUM_FEATURES, _NUM_FEATURES))
    for label, size, mean, product_means in moments.collect():
        sizes[label], means[label] = size, mean
        covariances[label][upper_indices] = covariances[label].T[upper_indices] = (
            product_means
        )
        covariances[label] -= np.outer(mean, mean)
    prior_log_odds = math.log((sizes[1] + 1) / (sizes[0] + 1))
    if not sizes.all():
        return Discriminant(prior_log_odds)

    weights = sizes / sizes.sum()
    pooled = np.tensordot(weights, covariances, 1)
    total_variance = (
        pooled.diagonal() + weights.prod() * (means[1] - means[0]) ** 2 + _MIN_VARIANCE
    )

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        shrinkage_target = total_variance * np.mean(blended.diagonal() / total_variance)
        return (1 - shrinkage) * blended + np.diag(
            shrinkage * shrinkage_target + _MIN_VARIANCE
        )

    return Discriminant(
        prior_log_odds, tuple(map(Gaussian, means, map(regularise, covariances)))
    )


def is_held_out(doc_id: Column) -> Column:
    """Flag one in five documents, by id checksum, as holdout data excluded from training."""
    return (F.crc32(doc_id.cast("string")) % FOLDS).eqNullSafe(0)


def classify_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on ``labels.quality``, excluding the holdout set, and score every document.

    Returns one row per input row: ``doc_id``, ``held_out``, a ``score`` from 0 to 1 based only on
    the full text, and ``predicted``, which is 1 when the score is at least ``threshold``.

    Null text is scored as empty, and identical texts get the same score. Rows with a null id are
    scored, but neither trained on nor held out. Null and conflicting labels are ignored; duplicate
    documents count once per row in training. Unless both labels occur, every score is the smoothed
    proportion of label 1. Empty input returns an empty result, and extra columns are ignored.
    """
    features_df = materialize(_extract_features(docs))
    score = _fit_to_labels(features_df, labels).score(F.col("statistics"))
    scored = features_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``classify_quality`` accepts, unchanged, without shuffling the text."""
    model = _fit_to_labels(_extract_features(docs), labels)
    # The explode stops the optimizer from inlining the features into every term of the score.
    features = F.explode(F.array(statistics(F.col("counts"))))
    return (
        docs.select(row_struct(docs), text_counts(F.col("text")).alias("counts"))
        .select("row", features.alias("statistics"))
        .filter(model.score(F.col("statistics")) >= threshold)
        .select("row.*")
    )


def _extract_features(docs: DataFrame) -> DataFrame:
    counts_df = docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
    return counts_df.select("doc_id", statistics(F.col("counts")).alias("statistics"))


def _fit_to_labels(features_df: DataFrame, labels: DataFrame) -> Discriminant:
    train_labels = labels.filter(~is_held_out(F.col("doc_id")))
    return fit_discriminant(with_label(features_df, train_labels, "quality"))
