"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from holdfast.llm import jaccard, shingles
from holdfast.llm.components import with_components
from holdfast.llm.jaccard import near_duplicate_groups, similar_pairs
from holdfast.llm.queries import jaccard_components
from holdfast.sources.inputs import create_small_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_prose,
    random_words,
    find_connected_components,
    split_words,
)
from tests.support import assert_rows_equal, read_arrow


def get_shingles(text, n):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(rows, n, threshold):
    shingle_sets = [(id, get_shingles(text, n)) for id, text in rows if id is not None]
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        if (overlap := len(set_a & set_b)) and (
            similarity := Fraction(overlap, len(set_a | set_b))
        ) >= Fraction(str(threshold)):
            yield min(a, b), max(a, b), float(similarity)


def brute_force_clusters(rows, n, threshold):
    component_by_id = find_connected_components(
        pair[:2] for pair in find_similar_pairs(rows, n, threshold)
    )
    return [
        (id, len(get_shingles(text, n)), component_by_id.get(id, id))
        for id, text in rows
    ]


def generate_near_duplicates(seed):
    """Generate star- and chain-shaped clusters of edited texts with similarities above and below the threshold.

    A third of the texts share a boilerplate line.
    """
    rng = random.Random(seed)
    texts, boilerplate = [], random_prose(rng, 25)
    for size in (1, 3, 8, 30, 60, 100, 150, 400):
        base_text = chain_text = random_prose(rng, size)
        for _ in range(12):
            chain_text = (
                apply_random_edits(rng, chain_text, 1)
                + " "
                + " ".join(random_words(rng, rng.randint(0, size // 15)))
            )
            texts += [
                chain_text,
                apply_random_edits(rng, base_text, rng.randint(0, 3)),
                f"{boilerplate} {random_prose(rng, rng.randint(1, 8))}",
            ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("n", "threshold", "part_shingles"),
    [(4, 0.85, 1 << 19), (5, 0.8, 4000), (1, 0.5, 20_000)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, small_blocks, n, threshold, part_shingles
):
    rows = generate_near_duplicates(n)
    groups = near_duplicate_groups(
        documents(spark, rows), n, threshold, part_shingles=part_shingles
    )
    assert_rows_equal(groups, brute_force_clusters(rows, n, threshold))


def test_similar_pairs_finds_all_matches_between_distinct_texts(
    spark, small_blocks, no_broadcasts
):
    rows = generate_near_duplicates(7)
    min_id_by_text = {text: id for id, text in sorted(rows, reverse=True)}
    exact_pairs = [
        (min_id_by_text[text], id, 1.0)
        for id, text in rows
        if id != min_id_by_text[text]
    ]
    near_pairs = list(
        find_similar_pairs([(id, text) for text, id in min_id_by_text.items()], 5, 0.8)
    )
    assert_rows_equal(
        similar_pairs(documents(spark, rows), part_shingles=5000),
        near_pairs + exact_pairs,
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(24)]
    rows = list(
        enumerate(
            map(" ".join, [words[:23], words[:20], words[5:], [*words[4:23], "x"]]),
            start=1,
        )
    )
    assert_rows_equal(similar_pairs(documents(spark, rows), 4, 0.85), [(1, 2, 0.85)])


def test_dissimilar_variants_are_pruned_before_pairing(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]

    def make_variant(id, n_edits):
        positions = rng.sample(range(5, 195, 5), n_edits)
        return id, " ".join(
            f"{word}-{id}" if position in positions else word
            for position, word in enumerate(words)
        )

    def spy_on_tiles(*args, original_tiles=jaccard._Join._tiles):
        tile_row_counts.append((tiles := original_tiles(*args)).count())
        return tiles

    rows = [
        make_variant(id, 0 if id == 0 else 1 if id < 100 else 6) for id in range(400)
    ]
    tile_row_counts = []
    monkeypatch.setattr(jaccard._Join, "_tiles", spy_on_tiles)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), part_shingles=10_000),
        brute_force_clusters(rows, 5, 0.8),
    )
    assert sum(tile_row_counts) < 2 * len(rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(2)
    long_text = random_prose(rng, 80_000)
    text = random_prose(rng, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, " \t\n"),
        (5, "A b"),
        (6, "a\x0bB"),
        (7, "É"),
        (8, "é"),
        (9, "a\xa0b"),
    ]
    rows += [
        (10, long_text),
        (11, apply_random_edits(rng, long_text, 50)),
        (None, text),
        (12, text),
        (12, text),
        (13, text),
        (13, "a b"),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["id", "row", "size", "component_id"], lit("mine"))
    )
    assert_rows_equal(near_duplicate_groups(docs), brute_force_clusters(rows, 5, 0.8))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_bitmap_filter_keeps_similar_sets_and_prunes_unrelated_sets():
    rng = random.Random(3)
    texts = [random_prose(rng, size) for size in range(240, 280)]
    sets = shingles.shingle_sets(
        pa.array([*texts, *(apply_random_edits(rng, text, 2) for text in texts)]), 5
    )
    bitmaps = [
        shingles.bitmap(shingle_set)
        for shingle_set in np.split(sets.values, sets.offsets[1:-1])
    ]
    tile = pa.table(
        {"side": [shingles.BOTH] * 80, "size": sets.lengths, "bitmap": bitmaps}
    )
    actual = {
        row: candidates.tolist()
        for row, candidates in shingles.find_candidates(tile, Fraction(4, 5))
    }
    assert len(set(map(len, bitmaps))) == 2
    assert actual == {row: [row + 40] for row in range(40)}


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    actual = with_components(
        spark.range(800), create_small_df(spark, edges, "a long, b long")
    )
    assert_rows_equal(
        actual,
        [(id, 0 if id < 100 else 400 if 400 <= id < 600 else id) for id in range(800)],
    )


def test_query_matches_brute_force(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_arrow(tiny_tables, "documents").to_pylist()
    ]
    assert_rows_equal(
        jaccard_components(spark, tiny_tables), brute_force_clusters(rows, 4, 0.85)
    )
