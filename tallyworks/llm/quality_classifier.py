"""Score text quality using regularised quadratic discriminant analysis on text statistics.

The method is from Friedman, "Regularized Discriminant Analysis" (1989). Good and poor texts are
each modelled as a Gaussian. Poor texts vary in many different ways, so their covariance is much
larger, which a linear classifier could not exploit. Spark aggregates the moments of all labelled
documents, and the fitted model is applied as a column expression.
"""

import string
from collections import Counter
from dataclasses import dataclass
from math import asin, log, log1p, sqrt
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    expr,
    lit,
    transform,
    zip_with,
)

from tallyworks.llm.frames import bind_once
from tallyworks.llm.tasks import annotate
from tallyworks.operators.joins import join_lookup

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "words_without_letters",
    "repeated_words",
    "stuttered_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
)
POOLING = 0.05
SHRINKAGE = 0.05

_SENTENCE_MARKS = ".,"
_CHARACTER_CLASSES = tuple(
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _SENTENCE_MARKS,
        "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
    )
)
_NOT_LETTERS = (string.punctuation + string.digits).encode()
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is its covariance's inverse Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: Column) -> Column:
        """Return log(prior * density) for a feature array, up to a constant shared by all classes."""
        centred = zip_with(
            features, lit(self.mean.tolist()), lambda value, mean: value - mean
        )
        whitening_matrix = array(*(lit(row) for row in self.whitening.tolist()))

        def squared_mahalanobis(vector: Column) -> Column:
            whitened = transform(
                whitening_matrix,
                lambda row: _array_sum(zip_with(row, vector, _product)),
            )
            return _array_sum(transform(whitened, lambda value: value * value))

        constant = self.log_prior + float(np.log(np.diag(self.whitening)).sum())
        return constant - bind_once(centred, squared_mahalanobis) / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior of the good class and, if both classes were seen, the (poor, good) Gaussians."""

    good_share: float
    classes: tuple[Gaussian, Gaussian] | None


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, an array of the :data:`STATISTICS` of each text.

    Sizes are log-transformed and proportions use the arcsine square root transform, which brings
    both closer to a Gaussian. All values are 0 for a text without words.
    """
    return annotate(
        docs, lambda text: (text_statistics(text),), "statistics array<double>"
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit on the documents from :func:`with_statistics` whose ``quality`` in ``labels`` is 0 or 1.

    Each class's covariance is blended with the pooled covariance by ``pooling``, and then shrunk
    towards the overall feature variances by ``shrinkage``, which must be positive. A document with
    several labels uses the lowest. Null ids and labels are ignored, and duplicate document rows are
    each counted.
    """
    doc_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    # With a leading 1, the outer product holds the count, the sums and the sums of products.
    moments_df = (
        join_lookup(features.select("doc_id", "statistics"), doc_labels_df, "doc_id")
        .selectExpr("quality", "concat(array(1D), statistics) AS x")
        .selectExpr(
            "quality",
            "posexplode(flatten(transform(x, a -> transform(x, b -> a * b))))",
        )
        .groupBy("quality", "pos")
        .agg(F.sum("col"))
    )
    dim = 1 + len(STATISTICS)
    sums = np.zeros((2, dim * dim))
    for quality, pos, total in moments_df.collect():
        sums[int(quality), pos] = total
    sums = sums.reshape(2, dim, dim)

    counts = sums[:, 0, 0]
    good_prior = float((counts[1] + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(good_prior, None)
    means, covariances = zip(*map(_mean_and_covariance, sums))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = np.maximum(
        np.diag(_mean_and_covariance(sums.sum(axis=0))[1]), _MIN_VARIANCE
    )

    def build_gaussian(
        prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> Gaussian:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * np.diag(variances)
        return Gaussian(log(prior), mean, np.linalg.inv(np.linalg.cholesky(shrunk_cov)))

    poor_class, good_class = map(
        build_gaussian, (1 - good_prior, good_prior), means, covariances
    )
    return QualityModel(good_prior, (poor_class, good_class))


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is good, and a binary ``predicted`` label.

    ``predicted`` is 1 if the score is at least 0.5. Every row is scored on its ``statistics`` alone,
    including rows with empty text or a null or duplicate id. A model that was not trained on both
    classes scores every row with its smoothed proportion of good labels.
    """
    score = lit(model.good_share)
    if model.classes:
        log_poor, log_good = (
            gaussian.log_density(col("statistics")) for gaussian in model.classes
        )
        score = 1 / (1 + exp(log_poor - log_good))
    return features.withColumn("score", score).withColumn(
        "predicted", expr("int(score >= 0.5)")
    )


def text_statistics(text: bytes) -> list[float]:
    """Compute the transformed :data:`STATISTICS` of one text."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n_words = len(words)
    n_bytes = sum(map(len, words))
    word_counts = Counter(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    lines = [line for line in text.splitlines() if line.strip()]
    proportions = [
        *(
            (len(text) - len(text.translate(None, char_class))) / n_bytes
            for char_class in _CHARACTER_CLASSES
        ),
        1 - len(text.translate(None, _NOT_LETTERS).split()) / n_words,
        1 - len(word_counts) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    return [
        log1p(n_words),
        log1p(n_bytes / n_words),
        *(asin(sqrt(p)) for p in proportions),
    ]


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _product(left: Column, right: Column) -> Column:
    return left * right


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
