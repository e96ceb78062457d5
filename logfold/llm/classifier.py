"""Quality classification using regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian over log-transformed, smoothed rates. Its covariance is shrunk
towards the pooled covariance of both classes, and then towards its diagonal (Friedman, "Regularized
Discriminant Analysis", 1989). Fitting is a single aggregation over all labelled documents. Scoring
is a column expression built from the inverse Cholesky factors, which are computed once per model.
"""

import itertools
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.statistics import text_statistics
from logfold.llm.tables import TableStore

# Each feature is log(numerator / denominator + smoothing). Smoothing prevents a single stray
# character from turning a short text into an outlier.
_RATE_FEATURES = (
    ("word_chars", "n_words", 1.0),
    ("n_distinct_words", "n_words", 0.05),
    ("n_repeat_words", "n_words", 0.3),
    ("n_short_words", "n_words", 0.2),
    ("n_letterless_words", "n_words", 0.2),
    ("n_sentences", "n_words", 0.2),
    ("n_symbols", "n_words", 0.05),
    ("n_exclamations", "n_words", 0.05),
    ("n_capitals", "word_chars", 0.2),
    ("n_non_letters", "word_chars", 0.2),
    ("n_dup_lines", "n_lines", 0.3),
)
_NUM_FEATURES = len(_RATE_FEATURES) + 1

# Added to every variance, so that a constant feature does not make the covariance singular.
_MIN_VARIANCE = 0.05


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, inverse Cholesky factor, and log density at the mean."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> Self:
        cholesky_factor = np.linalg.cholesky(covariance)
        log_peak = math.log(prior) - float(np.log(np.diag(cholesky_factor)).sum())
        return cls(mean, np.linalg.inv(cholesky_factor), log_peak)

    def log_density(self, features: Column) -> Column:
        """Return log(prior * density) for this class, up to an additive constant."""
        centred = [features[i] - mean for i, mean in enumerate(self.mean.tolist())]
        whitened = (
            sum(weight * value for weight, value in zip(row[: i + 1], centred))
            for i, row in enumerate(self.whitening.tolist())
        )
        return self.log_peak - sum(value**2 for value in whitened) / 2


@dataclass(frozen=True)
class Discriminant:
    """A fitted classifier. Predicts the prior of label 1 unless it was trained on both labels."""

    positive_share: float
    classes: tuple[Gaussian, Gaussian] | None = None

    def score(self, statistics: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, to the output of ``text_statistics``."""
        if self.classes is None:
            return statistics.withColumn("score", F.lit(self.positive_share))
        log_p0, log_p1 = (
            gaussian.log_density(F.col("features")) for gaussian in self.classes
        )
        return (
            statistics.withColumn("features", _build_feature_vector())
            .withColumn("score", 1 / (1 + F.exp(log_p0 - log_p1)))
            .drop("features")
        )


def score_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Fit a classifier on ``labels`` and return ``doc_id`` and ``score`` for each row of ``docs``.

    Each text is read once, in full, and is the only input to its score. Null text is scored as
    empty, and rows with a null or duplicate id are scored normally. Empty input returns an empty
    result. See ``fit_discriminant`` for ``labels`` and the options.
    """
    with TableStore(docs.sparkSession, "quality-classifier") as store:
        statistics = store.result(text_statistics(docs, "doc_id"))
    model = fit_discriminant(statistics, labels, **options)
    return model.score(statistics).select("doc_id", "score")


def fit_discriminant(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.5,
    shrinkage: float = 0.1
) -> Discriminant:
    """Fit the classifier on the ``text_statistics`` rows whose ``doc_id`` has a label.

    ``labels`` has the columns ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are
    ignored, duplicate labels count once, and a document with both labels is used in both classes.
    ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` that of the diagonal.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage lie between 0 and 1")
    valid_labels = (
        labels.select("doc_id", "label").where(F.col("label").isin(0, 1)).distinct()
    )
    examples = statistics.select(
        "doc_id", _build_feature_vector().alias("features")
    ).join(valid_labels, "doc_id")
    counts, means, covariances = _class_moments(examples)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return Discriminant(float(priors[1]))

    pooled_cov = np.average(covariances, axis=0, weights=counts)
    blended_covs = (1 - pooling) * covariances + pooling * pooled_cov
    identity = np.eye(_NUM_FEATURES)
    shrunk_covs = (1 - shrinkage) * blended_covs + (
        shrinkage * blended_covs + _MIN_VARIANCE
    ) * identity
    return Discriminant(
        float(priors[1]), tuple(map(Gaussian.of, priors, means, shrunk_covs))
    )


def _build_feature_vector() -> Column:
    log_rates = (
        F.log(F.col(numerator) / F.greatest(denominator, F.lit(1)) + smoothing)
        for numerator, denominator, smoothing in _RATE_FEATURES
    )
    return F.array(*log_rates, F.log1p("n_words"))


def _class_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the example count, feature mean and covariance of each class, indexed by label."""
    features = [F.col("features")[i] for i in range(_NUM_FEATURES)]
    products = (a * b for a, b in itertools.combinations_with_replacement(features, 2))
    moments = examples.groupBy(F.col("label").cast("int")).agg(
        F.count("*"), F.array(*map(F.avg, features)), F.array(*map(F.avg, products))
    )
    counts = np.zeros(2)
    means = np.zeros((2, _NUM_FEATURES))
    second_moments = np.zeros((2, _NUM_FEATURES, _NUM_FEATURES))
    rows, columns = np.triu_indices(_NUM_FEATURES)
    for label, count, mean, second_moment in moments.collect():
        counts[label], means[label] = count, mean
        second_moments[label, rows, columns] = second_moments[label, columns, rows] = (
            second_moment
        )
    return counts, means, second_moments - means[:, :, None] * means[:, None, :]
