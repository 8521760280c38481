"""Near-duplicate embeddings by an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least `t` are at most `epsilon = sqrt(2 - 2t)` apart, and so are their
projections onto the leading principal axes. Vectors are sorted by their cell in an epsilon-wide grid over those axes.
Two intervals of this order are split and joined recursively, pruning pairs whose bounding boxes are more than epsilon
apart. The upper levels of the recursion run as Spark joins on bounding boxes; each remaining pair of bounded-size
sequences is then joined within one task. At the leaves, low-dimensional sketches on the same axes give an upper bound
on each cosine similarity, and only candidates that pass this filter are compared in full.

The join is exact, but pruning depends on the data: vectors spread evenly across all dimensions have no distant
intervals, so the cost becomes quadratic in the group size.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.functions.nulls import named
from holdfast.llm.arrays import ArrowColumn, Ragged, as_lists, as_matrix
from holdfast.llm.components import UnionFind, with_components
from holdfast.llm.frames import elementwise, lookup
from holdfast.llm.gaussian import mean_and_covariance, total_moments
from holdfast.llm.workers import map_groups, prepare_workers
from holdfast.operators.ordering import with_row_number
from holdfast.sources.scratch import materialize_parquet

THRESHOLD = 0.93
GRID_AXES = 8
# A vector is shuffled once per neighboring sequence, so sequences are as long as task memory allows.
VECTORS_PER_SEQUENCE = 1 << 15
SEQUENCE_COORDINATES = 1 << 21

_LEAF_VECTORS = 256
_FAN_OUT = 8
# PCA uses only this many leading coordinates. Any orthonormal axes produce the same links.
_AXIS_COORDINATES = 512
_MIN_SKETCH_AXES = 31
_ROUNDING_TOLERANCE = 1e-9
# Exceeds the float32 rounding error in the dot product of two sketches (unit norm, at most 129 elements).
_SKETCH_TOLERANCE = 1e-4
_LINK_SCHEMA = "node long, n_links long, a long, b long"

Interval = tuple[int, int]


def _normalize_vectors(column: ArrowColumn, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, then truncate or zero-pad them to `width` coordinates."""
    vectors = Ragged.from_lists(column)
    row_idx = vectors.owners
    starts = vectors.offsets[:-1]
    values = (
        vectors.values.astype(np.float64)
        / np.maximum.reduceat(np.abs(vectors.values), starts)[row_idx]
    )
    values /= np.sqrt(np.add.reduceat(values * values, starts))[row_idx]
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < vectors.lengths[:, None]] = values[
        np.arange(len(row_idx)) - starts[row_idx] < width
    ]
    return matrix


def _principal_axes(nodes: DataFrame, max_dim: int) -> np.ndarray:
    """Return the top quarter of the principal axes (more for short vectors) as columns, by descending variance."""
    width = min(max_dim, _AXIS_COORDINATES)
    (moments,) = total_moments(
        nodes.select("vector"),
        lambda batch: [_normalize_vectors(batch["vector"], width)],
        1,
        width,
    )
    axes = np.linalg.eigh(mean_and_covariance(moments)[1]).eigenvectors[:, ::-1]
    return np.ascontiguousarray(axes[:, : max(_MIN_SKETCH_AXES, width // 4)])


def compute_sketches(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project each unit vector onto orthonormal axes and append the norm of its residual.

    The dot product of two sketches treats the residuals as parallel, so it is an upper bound on cosine similarity.
    """
    points = vectors[:, : len(axes)] @ axes[: vectors.shape[1]]
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))]
    )


def _with_grid_order(nodes: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Add each vector's projection onto the axes (`point`) and its grid-order `position` within its group."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return as_lists(_normalize_vectors(vectors, len(axes)) @ axes)

    cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    projected = nodes.withColumn("point", project("vector")).withColumn("cell", cell)
    return with_row_number(projected, ["cell", "node"], ["group"])


def _find_candidate_sequence_pairs(
    boxes: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Search each group top-down for sequence pairs `a` <= `b` whose bounding boxes are within epsilon."""
    pairs = boxes.filter("sequence = 0").select(
        "group", col("sequence").alias("a"), col("sequence").alias("b")
    )
    span = 1
    max_sequence = boxes.agg(F.max("sequence")).first()[0]
    while span <= max_sequence:
        span *= _FAN_OUT
    extent = elementwise(F.min, "low", n_axes), elementwise(F.max, "high", n_axes)
    squared_gaps = [
        f"pow(greatest(low_a[{axis}] - high_b[{axis}], low_b[{axis}] - high_a[{axis}], 0), 2)"
        for axis in range(n_axes)
    ]
    while span := span // _FAN_OUT:
        intervals = boxes.groupBy("group", expr(f"sequence div {span}")).agg(*extent)
        for side in "ab":
            children = explode(
                F.sequence(col(side) * _FAN_OUT, col(side) * _FAN_OUT + _FAN_OUT - 1)
            )
            side_boxes = intervals.toDF("group", side, f"low_{side}", f"high_{side}")
            pairs = pairs.withColumn(side, children).join(side_boxes, ["group", side])
        pairs = (
            pairs.filter("a <= b")
            .filter(expr(" + ".join(squared_gaps)) <= epsilon**2)
            .select("group", "a", "b")
        )
    return pairs


def find_candidate_leaf_pairs(
    points: np.ndarray, interval_a: Interval, interval_b: Interval, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf slices whose bounding boxes are within epsilon. The intervals must be equal or disjoint."""

    @cache
    def get_bounding_box(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:end].min(axis=0), points[start:end].max(axis=0)

    def split_interval(start: int, end: int) -> list[Interval]:
        middle = (start + end) // 2
        return (
            [(start, middle), (middle, end)]
            if end - start > _LEAF_VECTORS
            else [(start, end)]
        )

    def join_intervals(a: Interval, b: Interval) -> Iterator[tuple[slice, slice]]:
        (low_a, high_a), (low_b, high_b) = get_bounding_box(*a), get_bounding_box(*b)
        if (
            np.linalg.norm(np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0))
            > epsilon
        ):
            return
        child_pairs = [
            (left, right)
            for left in split_interval(*a)
            for right in split_interval(*b)
            if left <= right
        ]
        if len(child_pairs) == 1:
            yield slice(*a), slice(*b)
        else:
            for pair in child_pairs:
                yield from join_intervals(*pair)

    return join_intervals(interval_a, interval_b)


def _join_sequences(
    rows: pa.Table, axes: np.ndarray, threshold: float, epsilon: float
) -> Iterator[tuple]:
    """Yield spanning forest edges and per-vector counts for the links within one sequence or between two."""
    rows = rows.sort_by("position")
    n, width = len(rows), len(rows["vector"][0])
    vectors = np.vstack(
        [
            _normalize_vectors(batch["vector"], width)
            for batch in rows.to_batches(_LEAF_VECTORS)
        ]
    )
    sketches = compute_sketches(vectors, axes)
    sketches_f32 = sketches.astype(np.float32)
    nodes, ids, copies, sequence = (
        rows[name].to_numpy() for name in ("node", "id", "copies", "sequence")
    )
    right_start = int(np.searchsorted(sequence, sequence[-1]))
    n_links = np.zeros(n, np.int64)
    forest = UnionFind(n)
    for a, b in find_candidate_leaf_pairs(
        sketches[:, :GRID_AXES], (0, right_start or n), (right_start, n), epsilon
    ):
        upper_bounds = sketches_f32[a] @ sketches_f32[b].T
        if upper_bounds.max() < threshold - _SKETCH_TOLERANCE:
            continue
        candidates = (
            np.flatnonzero(upper_bounds.max(axis=1) >= threshold - _SKETCH_TOLERANCE)
            + a.start
        )
        is_linked = vectors[candidates] @ vectors[b].T >= threshold
        if a == b:
            is_linked &= candidates[:, None] < np.arange(b.start, b.stop)
        n_links[candidates] += is_linked @ copies[b]
        n_links[b] += copies[candidates] @ is_linked
        merges_components = (
            is_linked & (forest.tree[candidates, None] != forest.tree[b])
        ).any(axis=1)
        for row, link_mask in zip(
            candidates[merges_components], is_linked[merges_components]
        ):
            neighbors = forest.apart(row, np.flatnonzero(link_mask) + b.start)
            yield from (
                (None, None, ids[row], ids[neighbor])
                for neighbor in neighbors[forest.connect(row, neighbors)]
            )
    yield from (
        (nodes[row], n_links[row], None, None) for row in np.flatnonzero(n_links)
    )


def _find_links(nodes: DataFrame, threshold: float, sequence_vectors: int) -> DataFrame:
    max_dim = nodes.agg(F.max(size("vector"))).first()[0]
    if max_dim is None:
        return nodes.sparkSession.createDataFrame([], _LINK_SCHEMA)
    epsilon = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    axes = _principal_axes(nodes, max_dim)
    n_axes = min(max_dim, GRID_AXES)
    ordered = _with_grid_order(nodes.drop("digest"), axes[:, :n_axes], epsilon)
    sequence_length = (
        f"least({sequence_vectors}, ceil({SEQUENCE_COORDINATES} / size(vector)))"
    )
    ordered = materialize_parquet(
        ordered.withColumn(
            "sequence", expr(f"(position - 1) div {sequence_length}")
        ).drop("cell")
    )
    extent = elementwise(F.min, "point", n_axes).alias("low"), elementwise(
        F.max, "point", n_axes
    ).alias("high")
    pairs = _find_candidate_sequence_pairs(
        materialize_parquet(ordered.groupBy("group", "sequence").agg(*extent)),
        n_axes,
        epsilon,
    )
    tasks = materialize_parquet(pairs.withColumn("task", monotonically_increasing_id()))
    task_sequences = tasks.select(
        "task", "group", explode(array_distinct(array("a", "b"))).alias("sequence")
    )
    task_vectors = task_sequences.join(ordered, ["group", "sequence"]).drop(
        "group", "point"
    )
    return materialize_parquet(
        map_groups(
            task_vectors,
            "task",
            lambda rows: _join_sequences(rows, axes, threshold, epsilon),
            _LINK_SCHEMA,
        )
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    *,
    id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    sequence_vectors: int = VECTORS_PER_SEQUENCE,
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the smallest id in its connected component) and `kept` flag.

    Two rows are linked if their cosine similarity, in double precision, is at least `threshold` and their `within`
    values are equal and non-null. Identical vectors are deduplicated before the join but counted once per occurrence,
    so duplicate rows are linked to each other. Rows with the same id share a component.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. A row with a null id has no links and a null component, and is kept. Other columns are
    ignored, and empty input produces empty output. `sequence_vectors` only limits memory per task.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    prepare_workers(embeddings.sparkSession)
    label = named(within) if within else lit(0)
    # Upcast single-precision vectors only inside tasks, which is lossless and keeps shuffles small.
    ((_, dtype),) = embeddings.select(named(vector)).dtypes
    vector_col = (
        named(vector)
        if dtype == "array<float>"
        else named(vector).cast("array<double>")
    )
    rows = embeddings.select(named(id).cast("long"), vector_col, label)
    rows = rows.toDF("id", "vector", "label").withColumn(
        "group", to_json(struct("label", size("vector")))
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        isnotnull("id")
        & isnotnull("label")
        & is_finite
        & exists("vector", lambda x: x != 0)
    )
    digest = array(*[xxhash64(lit(seed), "group", "vector") for seed in (1, 2)])
    rows = rows.withColumn("digest", when(is_valid, digest))

    grouped_by_vector = rows.filter("digest IS NOT NULL").groupBy(
        "digest", "group", "vector"
    )
    nodes = grouped_by_vector.agg(F.min("id").alias("id"), count("*").alias("copies"))
    nodes = materialize_parquet(nodes.withColumn("node", monotonically_increasing_id()))
    links = _find_links(nodes, threshold, sequence_vectors)

    link_totals = (
        links.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("n_links").alias("others"))
    )
    n_links = (zeroifnull("others") + col("copies") - 1).alias("n_links")
    counts_by_digest = nodes.join(link_totals, "node", "left").select(
        "digest", col("id").alias("original"), n_links
    )
    members = materialize_parquet(
        lookup(rows.select("id", "digest"), counts_by_digest, ["digest"]).drop("digest")
    )
    edges = links.select("a", "b").union(members.select("id", "original"))
    return with_components(members, edges).select(
        col("id").alias(id),
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )
