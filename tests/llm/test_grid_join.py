"""Test the grid order join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from holdfast.llm import grid_join
from holdfast.llm.grid_join import (
    find_candidate_leaf_pairs,
    near_duplicate_vectors,
    compute_sketches,
)
from holdfast.llm.queries import embedding_duplicates
from holdfast.sources.inputs import create_small_df
from tests.llm.corpus import find_connected_components
from tests.support import NAN, assert_rows_equal, read_arrow

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_by_id = find_connected_components(ids[np.argwhere(adjacency)].tolist())
    degrees = zip(ids.tolist(), adjacency.sum(1).tolist())
    return [
        (
            vec_id,
            degree,
            component_by_id.get(vec_id, vec_id),
            component_by_id.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, degree in degrees
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "sequence_vectors"),
    [(3, 0.997, 12), (24, 0.93, 600), (200, 0.93, 600)],
)
def test_link_counts_and_clusters_match_brute_force(
    spark, dimensions, threshold, sequence_vectors
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(300, dimensions))
    vectors = centroids[rng.zipf(1.3, 1400) % 300] + rng.normal(
        0, 0.27, (1400, dimensions)
    )
    vectors = np.vstack(
        [vectors, vectors[:50], 3 * vectors[:50], np.repeat(vectors[:1], 100, axis=0)]
    )
    rows = list(
        zip(
            rng.permutation(1600).tolist(),
            vectors.tolist(),
            rng.choice(3, 1600, p=[0.8, 0.1, 0.1]).tolist(),
        )
    )
    vectors_df = create_small_df(spark, rows, SCHEMA)
    result_df = near_duplicate_vectors(
        vectors_df, threshold, within="label", sequence_vectors=sequence_vectors
    )
    assert_rows_equal(result_df, brute_force_clusters(rows, threshold))


def test_single_precision_vectors_are_compared_in_double_precision(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "SEQUENCE_COORDINATES", 64)
    # Similarities to the first vector are so close to the threshold that single precision would misclassify some pairs.
    boundary_vectors = np.outer(
        np.linspace(1, 2, 100), [0.93, math.sqrt(1 - 0.93**2)]
    ).astype(np.float32)
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate([[1.0, 0.0], *boundary_vectors.tolist()])
    ]
    expected = brute_force_clusters(rows, 0.93)
    assert 20 < expected[0][1] < 80
    invalid_rows = [
        (-1, [math.inf, 1.0], 1),
        (-2, [NAN, 1.0], 1),
        (-3, [0.0, 0.0], 1),
        (-4, [1.0, None], 1),
    ]
    vectors_df = create_small_df(
        spark, rows + invalid_rows, SCHEMA.replace("double", "float")
    )
    assert_rows_equal(
        near_duplicate_vectors(vectors_df),
        expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows],
    )


@pytest.mark.parametrize("dimensions", [40, 64, 90])
def test_sketches_upper_bound_cosine_similarity_and_prune_unrelated_pairs(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(500, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sketches = compute_sketches(vectors, np.linalg.qr(rng.normal(size=(64, 31))).Q)
    upper_bounds = sketches @ sketches.T
    assert (upper_bounds >= vectors @ vectors.T - 1e-12).all()
    assert np.array_equal(upper_bounds >= 0.93, np.eye(500, dtype=bool))


def test_prunes_distant_intervals_within_and_across_tasks(spark):
    points = np.linspace(0, 32, 8192)[:, None]
    assert (
        len(list(find_candidate_leaf_pairs(points, (0, 8192), (0, 8192), 0.5)))
        == 32 + 31
    )
    bounding_boxes_df = spark.range(100).selectExpr(
        "'all' AS group",
        "id AS sequence",
        "array(id + 0d) AS low",
        "array(id + 0.9d) AS high",
    )
    pairs_df = grid_join._find_candidate_sequence_pairs(bounding_boxes_df, 1, 0.5)
    assert_rows_equal(
        pairs_df, [("all", a, b) for a in range(100) for b in (a, a + 1) if b < 100]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, no_broadcasts):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [math.inf, 1.0]]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    )
    near_duplicates = [
        (-1, [1e300, 0.0], 1),
        (-2, [1e-300, 0.0], 1),
        (-3, [1.0, 0.1], 1),
        (-3, [1.0, 0.1], 1),
    ]
    rows = (
        [(vec_id, *row) for vec_id, row in enumerate(singletons)]
        + near_duplicates
        + [(None, [1.0, 0.1], 1)]
    )
    vectors_df = create_small_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["id", "group", "n_links"], lit("mine"))
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), None]
    ] + [(vec_id, 3, -3, vec_id == -3) for vec_id, _, _ in near_duplicates]
    assert_rows_equal(near_duplicate_vectors(vectors_df, within="label"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], None)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    assert_rows_equal(
        near_duplicate_vectors(create_small_df(spark, rows, SCHEMA)),
        [(1, 0, 1, True)] * len(rows),
    )


def test_embedding_duplicates_matches_brute_force(spark, tiny_tables):
    rows = [
        tuple(row.values()) for row in read_arrow(tiny_tables, "embeddings").to_pylist()
    ]
    assert_rows_equal(
        embedding_duplicates(spark, tiny_tables), brute_force_clusters(rows, 0.93)
    )
