"""Means, covariances and Mahalanobis distances from partial sums that can be merged in any order.

The moment matrix of vectors `x` is the sum of the outer products of `(1, x)`. It holds the count, sums and sums of
products.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    lit,
    posexplode,
    size,
    zip_with,
)

from holdfast.llm.workers import map_batches


def with_ones(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(vectors)), vectors])


def mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def total_moments(
    df: DataFrame,
    split_by_class: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_classes: int,
    n_features: int,
) -> np.ndarray:
    """Compute per-class moment matrices over all rows. `split_by_class` returns each class's vectors in a batch."""
    shape = n_classes, n_features + 1, n_features + 1

    def sum_partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        total = np.zeros(shape)
        for batch in batches:
            total += [
                augmented.T @ augmented
                for augmented in map(with_ones, split_by_class(batch))
            ]
        yield (total.ravel(),)

    partial_sums_df = map_batches(
        df, sum_partition_moments, "moments array<double>"
    ).select(posexplode("moments"))
    sums = partial_sums_df.groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
    moments = np.zeros(shape)
    moments.flat[sums["pos"].to_numpy()] = sums["total"].to_numpy()
    return moments


class Gaussian(NamedTuple):
    """A normal distribution parameterised by its inverse Cholesky factor: `whitening @ (1, x)` is standard normal."""

    whitening: np.ndarray
    log_determinant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        whitening = np.linalg.solve(factor, np.column_stack([-mean, np.eye(len(mean))]))
        return cls(whitening, 2 * float(np.log(np.diag(factor)).sum()))


def squared_distance(vector: Column, whitening: Column) -> Column:
    """Return the squared Mahalanobis distance of a vector, given a whitening matrix as an array of rows."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    repeated_vector = array_repeat(array_prepend(vector, 1.0), size(whitening))
    return array_sum(
        zip_with(
            whitening,
            repeated_vector,
            lambda row, x: array_sum(zip_with(row, x, lambda a, b: a * b)) ** 2,
        )
    )
