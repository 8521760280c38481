"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of document statistics.

Each class is modelled as a Gaussian over transformed statistics. Its covariance is shrunk towards the pooled covariance
and then towards the diagonal, so it stays invertible even if a class is small or has a zero-variance feature.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp, from_json, lit, log, log1p, sqrt

from holdfast.functions.nulls import named
from holdfast.llm.arrays import as_matrix
from holdfast.llm.gaussian import (
    Gaussian,
    mean_and_covariance,
    squared_distance,
    total_moments,
)
from holdfast.llm.statistics import smoothed_ratio
from holdfast.sources import files

POOLING = 0.05
SHRINKAGE = 0.05
TEMPERATURE = 8.0

_MIN_VARIANCE = 1e-6


def _features() -> list[Column]:
    """Build approximately normal features by taking logs of sizes and square roots of ratios."""
    word_stats = [
        "n_distinct_words",
        "n_short_words",
        "n_doubled_words",
        "n_repeat_words",
        "n_stops",
    ]
    char_stats = ["n_symbols", "n_capitals", "n_digits", "n_exclamations"]
    return [
        log1p("n_words"),
        log(smoothed_ratio("word_chars", "n_words", 1, usual=5)),
        sqrt(smoothed_ratio("n_dup_lines", "n_lines", 1)),
        *[sqrt(smoothed_ratio(name, "n_words", 1)) for name in word_stats],
        *[sqrt(smoothed_ratio(name, "word_chars", 1)) for name in char_stats],
    ]


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier that is fitted and applied to `with_statistics` output, so scores depend only on the text."""

    poor: Gaussian
    good: Gaussian
    log_prior_odds: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        label_col: str,
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ) -> "QualityClassifier":
        """Fit in a single pass on all rows labelled 0 (poor) or 1 (good), without deduplicating them.

        Other labels and nulls are ignored. If either class has no rows, as in an empty table, every document is
        scored by the prior alone: the fraction of good rows, with add-one smoothing.
        """
        features = _features()

        def split_by_class(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            vectors = as_matrix(batch["x"])
            labels = batch["label"].to_numpy()
            return (vectors[labels == value] for value in (0, 1))

        training_df = stats_df.select(
            array(*features).alias("x"), named(label_col).cast("double").alias("label")
        )
        moments = total_moments(
            training_df.filter("label IN (0, 1)"), split_by_class, 2, len(features)
        )
        counts = moments[:, 0, 0]
        log_prior_odds = math.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            standard_normal = Gaussian.of(
                np.zeros(len(features)), np.eye(len(features))
            )
            return cls(standard_normal, standard_normal, log_prior_odds)

        means, covariances = zip(*map(mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        diagonal = np.diag(shrinkage * np.diag(pooled) + _MIN_VARIANCE)
        shrunk = [
            (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled) + diagonal
            for cov in covariances
        ]
        return cls(*map(Gaussian.of, means, shrunk), log_prior_odds)

    def score(self, stats_df: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
        """Add `score` in [0, 1], at least 0.5 if good is the more likely class. Null and empty texts are also scored.

        Gaussian tails are so thin that most posteriors saturate at exactly 0 or 1. Dividing the log odds by
        `temperature` keeps documents rankable without changing the predicted class.
        """

        def neg_log_likelihood(gaussian: Gaussian) -> Column:
            whitening = from_json(
                lit(json.dumps(gaussian.whitening.tolist())), "array<array<double>>"
            )
            return (
                squared_distance(array(*_features()), whitening)
                + gaussian.log_determinant
            ) / 2

        log_odds = (
            neg_log_likelihood(self.poor)
            - neg_log_likelihood(self.good)
            + self.log_prior_odds
        )
        return stats_df.withColumn("score", 1 / (1 + exp(-log_odds / temperature)))

    def save(self, spark: SparkSession, path: str) -> None:
        classes = [
            [gaussian.whitening.tolist(), gaussian.log_determinant]
            for gaussian in (self.poor, self.good)
        ]
        files.write_text(
            spark,
            path,
            json.dumps({"classes": classes, "log_prior_odds": self.log_prior_odds}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        params = json.loads(files.read_text(spark, path))
        return cls(
            *[
                Gaussian(np.array(whitening), log_det)
                for whitening, log_det in params["classes"]
            ],
            params["log_prior_odds"]
        )
