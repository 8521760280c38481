"""Minimum covariance determinant (MCD) estimates for any number of groups of any size, using all rows.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999). Each concentration step refits a group on the fraction of rows
closest to the previous fit, which lowers the determinant. Groups are hash-partitioned into chunks. Each chunk tries
many initializations locally, and the best per group is refined over all rows: each chunk sums its moments into narrow
distance bins, which are accumulated in ascending order. A step thus takes one pass and never sorts or collects a group.

Every covariance is regularized by adding the identity matrix (as in Boudt et al., 2020), so a feature that is constant
in most of a group does not make it singular. Features must be scaled so that a difference of 1 is negligible.
"""

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.llm.arrays import as_lists, as_matrix, is_run_start
from holdfast.llm.frames import broadcast_if_small, elementwise, with_aggregates
from holdfast.llm.gaussian import Gaussian, mean_and_covariance, with_ones
from holdfast.llm.workers import map_batches, map_groups
from holdfast.sources.scratch import materialize_parquet

SUPPORT_FRACTION = 0.6
MAX_STEPS = 20
TOLERANCE = 0.02
CHUNK_ROWS = 4096

_STARTS, _STEPS_PER_START = 32, 2
_REWEIGHTED_SHARE = 0.975
_BINS_PER_DOUBLING = 24
_NEAREST, _FARTHEST = 2.0**-4, 2.0**12
_ESTIMATE_SCHEMA = "group long, n_rows long, whitening array<array<double>>, log_determinant double, is_final boolean"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _fit(moments: np.ndarray, support: float) -> Gaussian:
    """Fit a Gaussian to the moments of the closest rows, with a consistency correction for the trimmed variance."""
    mean, covariance = mean_and_covariance(moments)
    cutoff = chi_square_quantile(support, len(mean))
    variance_ratio = (
        _wilson_hilferty_normal(len(mean) + 2).cdf(math.cbrt(cutoff / (len(mean) + 2)))
        / support
    )
    return Gaussian.of(mean, covariance / variance_ratio + np.eye(len(mean)))


def _unpack_upper_triangle(packed_moments: np.ndarray, dimensions: int) -> np.ndarray:
    """Rebuild the symmetric moment matrix from its upper triangle."""
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.triu_indices(dimensions + 1)] = packed_moments
    return moments + np.triu(moments, 1).T


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct vectors, with a 1 prepended, and their row counts."""
    for chunk in batch["rows"]:
        vectors, counts = chunk.values.flatten()
        yield with_ones(as_matrix(vectors)), counts.to_numpy()


def _distances(vectors: np.ndarray, whitening: np.ndarray) -> np.ndarray:
    return np.square(whitening @ vectors.T).sum(axis=0)


def _best_initial_estimate(
    vectors: np.ndarray, counts: np.ndarray, support: float
) -> Gaussian:
    """Run a few concentration steps from a chunk's median and random subsets, and return the lowest-determinant fit."""
    rng = np.random.default_rng(0)
    width = vectors.shape[1]
    weighted = vectors * counts[:, None]

    def run_concentration_steps(initial_subset: np.ndarray) -> Gaussian:
        fit = _fit(initial_subset.T @ initial_subset, support)
        for _ in range(_STEPS_PER_START):
            order = np.argsort(_distances(vectors, fit.whitening))
            closest = order[
                : np.searchsorted(np.cumsum(counts[order]), support * counts.sum()) + 1
            ]
            fit = _fit(weighted[closest].T @ vectors[closest], support)
        return fit

    random_subsets = vectors[
        rng.integers(len(vectors), size=(min(_STARTS, len(vectors) - 1), width))
    ]
    fits = map(
        run_concentration_steps,
        [np.median(vectors, axis=0, keepdims=True), *random_subsets],
    )
    return min(fits, key=lambda fit: fit.log_determinant)


def _distance_bins(distances: np.ndarray | float) -> np.ndarray:
    return np.floor(
        np.log2(np.clip(distances, _NEAREST, _FARTHEST)) * _BINS_PER_DOUBLING
    ).astype(np.int32)


def _sum_by_distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins, moment_sums = [], []
        for (vectors, counts), whitening in zip(
            _iter_chunks(batch), batch["whitening"]
        ):
            bin_ids = _distance_bins(_distances(vectors, as_matrix(whitening.values)))
            order = np.argsort(bin_ids)
            starts, (rows, columns) = np.flatnonzero(
                is_run_start(bin_ids[order])
            ), np.triu_indices(vectors.shape[1])
            bins.append(bin_ids[order[starts]])
            moment_sums.append(
                np.add.reduceat(
                    (vectors[:, rows] * vectors[:, columns] * counts[:, None])[order],
                    starts,
                )
            )
        keys = batch.select(["group", "log_determinant"]).take(
            np.repeat(np.arange(len(bins)), list(map(len, bins)))
        )
        yield keys.append_column("bin", np.concatenate(bins)).append_column(
            "cells", as_lists(np.vstack(moment_sums))
        )


def _chunk_vectors(vectors: DataFrame, chunk_rows: int) -> DataFrame:
    distinct = vectors.groupBy("group", "x").agg(count("*").alias("copies"))
    with_chunk_counts = with_aggregates(
        distinct, ["group"], ceil(count("*") / chunk_rows).alias("chunks")
    )
    rows = sort_array(collect_list(struct("x", "copies"))).alias("rows")
    return materialize_parquet(
        with_chunk_counts.groupBy("group", pmod(xxhash64("x"), "chunks"))
        .agg(rows)
        .select("group", "rows")
    )


def _initial_estimates(chunks: DataFrame, support: float) -> DataFrame:
    def fit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for group, chunk in zip(batch["group"].to_pylist(), _iter_chunks(batch)):
                fit = _best_initial_estimate(*chunk, support)
                yield group, fit.log_determinant, fit.whitening.tolist()

    candidates = map_batches(
        chunks,
        fit_chunks,
        "group long, log_determinant double, whitening array<array<double>>",
    )
    best = candidates.groupBy("group").agg(
        F.min(struct("log_determinant", "whitening")).whitening.alias("whitening")
    )
    return materialize_parquet(best.withColumn("log_determinant", lit(math.inf)))


def _concentration_step(
    chunks: DataFrame,
    estimates: DataFrame,
    dimensions: int,
    support: float,
    is_last: bool,
) -> DataFrame:
    """Run one concentration step. A group that has converged gets a final refit on all its inliers."""

    def refit(histogram: pa.Table) -> Iterator[tuple]:
        histogram = histogram.sort_by("bin")
        cumulative_moments = np.cumsum(as_matrix(histogram["cells"]), axis=0)
        n_rows = round(cumulative_moments[-1, 0])
        cutoff_idx = np.searchsorted(cumulative_moments[:, 0], support * n_rows)
        fit = _fit(
            _unpack_upper_triangle(cumulative_moments[cutoff_idx], dimensions), support
        )
        is_final = (
            is_last
            or fit.log_determinant > histogram["log_determinant"][0].as_py() - TOLERANCE
        )
        if is_final:
            inliers = histogram["bin"].to_numpy() <= _distance_bins(
                chi_square_quantile(_REWEIGHTED_SHARE, dimensions)
            )
            fit = _fit(
                _unpack_upper_triangle(
                    cumulative_moments[max(inliers.sum() - 1, cutoff_idx)], dimensions
                ),
                _REWEIGHTED_SHARE,
            )
        yield histogram["group"][
            0
        ].as_py(), n_rows, fit.whitening.tolist(), fit.log_determinant, is_final

    binned = chunks.join(broadcast_if_small(estimates), "group").mapInArrow(
        _sum_by_distance,
        "group long, log_determinant double, bin int, cells array<double>",
    )
    moment_sums = elementwise(F.sum, "cells", math.comb(dimensions + 2, 2)).alias(
        "cells"
    )
    return materialize_parquet(
        map_groups(
            binned.groupBy("group", "log_determinant", "bin").agg(moment_sums),
            "group",
            refit,
            _ESTIMATE_SCHEMA,
        )
    )


def robust_estimates(
    vectors: DataFrame,
    dimensions: int,
    support: float = SUPPORT_FRACTION,
    max_steps: int = MAX_STEPS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return `n_rows` and the `whitening` matrix for each numeric `group`, estimated from its finite vectors `x`.

    `support` is the fraction of each group assumed to be inliers. All rows tied at the cutoff are included.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    chunks = _chunk_vectors(vectors, chunk_rows)
    pending = _initial_estimates(chunks, support)
    finished = []
    for step in range(1, max_steps + 1):
        estimates = _concentration_step(
            chunks, pending, dimensions, support, is_last=step == max_steps
        )
        finished.append(estimates.filter("is_final"))
        pending = estimates.filter("NOT is_final")
        if not pending.count():
            break
    return reduce(DataFrame.union, finished).select("group", "n_rows", "whitening")
