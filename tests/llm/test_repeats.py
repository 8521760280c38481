"""Test repeat removal against a brute-force index of all windows, and maximal repeats against their definition."""

import hashlib
import math
import random
from collections import defaultdict
from datetime import datetime
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from holdfast.llm.queries import repeat_removal
from holdfast.llm.repeats import remove_repeats, repeat_groups
from holdfast.llm.suffix_array import PaddedStrings, build_suffix_array, maximal_repeats
from tests.llm.corpus import documents, apply_random_edits, random_prose
from tests.support import assert_rows_equal, get_physical_plan, read_arrow


def brute_force_remove_repeats(rows, window=50):
    """Yield the ID, remaining bytes and removed spans for each row."""
    ranked = [
        (math.inf if id is None else id, id, (text or "").encode()) for id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for offset in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[offset : offset + window], rank)
    for rank, id, data in ranked:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if min_rank_by_window[data[offset : offset + window]] < rank:
                removed_mask[offset : offset + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield id, np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), list(
            zip(boundaries[::2], boundaries[1::2])
        )


def assert_repeats_removed(result, rows, window=50):
    actual = [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(rows, window), key=repr
    )


def generate_overlapping_documents(seed):
    rng = random.Random(seed)
    passages = [random_prose(rng, n) for n in (6, 8, 12, 30, 90)] + [
        "ab" * 60,
        "\0" * 70,
        "x" * 49,
    ]
    texts = [
        "".join(
            rng.choice(
                [
                    random_prose(rng, 9),
                    apply_random_edits(rng, rng.choice(passages), rng.randint(0, 1)),
                ]
            )
            for _ in range(5)
        )
        for _ in range(120)
    ]
    return list(zip(rng.sample(range(-500, 500), 140), texts + texts[:20]))


@pytest.mark.parametrize(
    ("window", "hot_anchor"), [(50, 1000), (50, 3), (16, 20), (101, 1000)]
)
def test_removal_matches_brute_force(spark, small_blocks, window, hot_anchor):
    rows = generate_overlapping_documents(window + hot_anchor)
    assert_repeats_removed(
        remove_repeats(documents(spark, rows), window, hot_anchor=hot_anchor),
        rows,
        window,
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    text = random_prose(rng, 40)
    duplicate_text = random_prose(rng, 40)
    long_text = random_prose(rng, 60_000)
    halves = "0123456789" * 2 + "abcde", "fghij" + "9876543210" * 2
    rows = [
        (1, None),
        (2, ""),
        (None, text),
        (None, None),
        (4, text),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, long_text),
    ]
    rows += [
        (7, long_text[1000:] + "z" * 5000),
        (8, halves[0]),
        (9, halves[1]),
        (10, "".join(halves)),
        (11, "z" * 50),
    ]
    assert_repeats_removed(remove_repeats(documents(spark, rows)), rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_input_without_a_full_window_has_no_repeats(spark, rows):
    assert_repeats_removed(remove_repeats(documents(spark, rows)), rows)
    assert repeat_groups(documents(spark, rows)).count() == 0


def test_other_columns_pass_through(spark):
    extra_columns = {
        "id": lit("mine"),
        "block": array(lit(1)),
        "a.b": lit(datetime(2025, 1, 2)),
        "kept": lit(0),
    }
    result = remove_repeats(
        documents(spark, [(1, "q" * 60), (2, "q" * 60 + "!")]).withColumns(
            extra_columns
        )
    )
    assert result.columns == ["doc_id", "id", "block", "a.b", "kept", "removed"]
    assert result.filter("doc_id = 2").first()[1:5] == (
        "mine",
        [1],
        datetime(2025, 1, 2),
        b"!",
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The characters before the dashes share their last UTF-8 byte, and those after them share their first.
    rows = [(1, "é" + "-" * 60 + "é"), (2, "aũ" + "-" * 60 + "èb")]
    assert (
        remove_repeats(documents(spark, rows)).filter("doc_id = 2").first().kept
        == b"a\xc5\xa8b"
    )
    assert (
        remove_repeats(documents(spark, rows), whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept
        == b"ab"
    )


def test_groups_contain_all_occurrences_and_cover_all_shared_windows(
    spark, small_blocks
):
    rows = generate_overlapping_documents(3)
    texts = {id: text.encode() for id, text in rows}
    window_index = defaultdict(set)
    for id, data in texts.items():
        for offset in range(len(data) - 49):
            window_index[data[offset : offset + 50]].add((id, offset))

    covered_windows = set()
    for _, group in groupby(
        sorted(repeat_groups(documents(spark, rows)).collect()),
        lambda row: row.repeat_id,
    ):
        group = list(group)
        (substring,) = {
            texts[row.doc_id][row.start : row.start + row.length] for row in group
        }
        expected = [
            (id, offset)
            for id, offset in window_index[substring[:50]]
            if texts[id].startswith(substring, offset)
        ]
        assert sorted((row.doc_id, row.start) for row in group) == sorted(expected)
        assert {row.first_id for row in group} == {min(expected)[0]}
        covered_windows |= {
            substring[offset : offset + 50] for offset in range(len(substring) - 49)
        }
    assert covered_windows == {
        window
        for window, occurrences in window_index.items()
        if len({id for id, _ in occurrences}) > 1
    }


def find_longest_shared_passages(rows, window=50):
    """Extend each window shared by multiple IDs to the longest passage common to all its occurrences.

    Return the length and occurrences of each distinct passage.
    """
    window_index = defaultdict(list)
    for id, data in {(id, (text or "").encode()) for id, text in rows}:
        for offset in range(len(data) - window + 1):
            window_index[data[offset : offset + window]].append((id, data, offset))
    passages = set()
    for occurrences in window_index.values():
        if len({id for id, _, _ in occurrences}) > 1:
            left_length = len(
                commonprefix([data[:offset][::-1] for _, data, offset in occurrences])
            )
            right_length = len(
                commonprefix([data[offset:] for _, data, offset in occurrences])
            )
            passages.add(
                (
                    left_length + right_length,
                    *sorted(
                        [(id, offset - left_length) for id, _, offset in occurrences],
                        key=repr,
                    ),
                )
            )
    return sorted(passages, key=repr)


def collect_passages(result):
    groups = defaultdict(list)
    for row in result.collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    return sorted(
        [
            (length, *sorted(occurrences, key=repr))
            for (_, length), occurrences in groups.items()
        ],
        key=repr,
    )


@pytest.mark.parametrize("hot_anchor", [3, 1000])
def test_groups_match_longest_shared_passages(spark, no_broadcasts, hot_anchor):
    rows = generate_overlapping_documents(4)
    rows += [
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (600, None),
        (601, ""),
    ]
    assert collect_passages(
        repeat_groups(documents(spark, rows), hot_anchor=hot_anchor)
    ) == find_longest_shared_passages(rows)


def test_repeat_is_not_split_by_partial_match_in_third_document(spark):
    text = "".join(random.Random(5).choices("abcdefgh ", k=9000))
    rows = [(1, text), (2, f"<{text}>"), (3, f"[{text[200:8000]}]")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["row", "start", "pattern"], lit("mine"))
    )
    assert collect_passages(repeat_groups(docs)) == [
        (7800, (1, 200), (2, 201), (3, 1)),
        (9000, (1, 0), (2, 1)),
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=9).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_maximal_repeats_match_their_definition(distinct_texts):
    texts = sorted(distinct_texts)
    strings = PaddedStrings(
        np.array([list(text.ljust(9, b"\0")) for text in texts], np.uint8),
        np.array(list(map(len, texts))),
    )
    substring_index = defaultdict(set)
    for row, text in enumerate(texts):
        for offset in range(len(text)):
            for end in range(offset + 3, len(text) + 1):
                substring_index[text[offset:end]].add((row, offset))

    def is_maximal(substring):
        left_contexts = {
            texts[row][offset - 1 : offset] if offset else row
            for row, offset in substring_index[substring]
        }
        right_contexts = {
            texts[row][offset + len(substring) :][:1] or row
            for row, offset in substring_index[substring]
        }
        return substring in distinct_texts or (
            len(left_contexts) > 1 and len(right_contexts) > 1
        )

    suffixes = build_suffix_array(strings, 3)
    actual = []
    for first, count, length in zip(*maximal_repeats(suffixes, strings)):
        occurrences = list(zip(suffixes.string.tolist(), suffixes.offset.tolist()))[
            first : first + count
        ]
        actual.append(
            (texts[occurrences[0][0]][occurrences[0][1] :][:length], set(occurrences))
        )
    assert sorted(actual) == [
        (substring, substring_index[substring])
        for substring in sorted(substring_index)
        if is_maximal(substring)
    ]


def test_query_matches_brute_force_and_scans_input_once(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_arrow(tiny_tables, "documents").to_pylist()
    ]
    expected = []
    for id, remaining_bytes, spans in brute_force_remove_repeats(rows):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                id,
                len(remaining_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    result = repeat_removal(spark, tiny_tables)
    assert_rows_equal(result, expected)
    assert get_physical_plan(result).split("Initial Plan")[0].count("FileScan") == 1
