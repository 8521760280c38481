"""Find maximal repeats in short byte strings with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that share a prefix form a longest common prefix (LCP) interval, and these intervals nest as a tree. Each is a
repeat that cannot be extended to the right. It is maximal if it is also left-diverse, meaning that its occurrences are
not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import is_run_start, spread

# Sentinel for the start of a string or differing preceding bytes. In both cases a repeat cannot be extended left.
DIVERSE = -1


class PaddedStrings(NamedTuple):
    """Byte strings stored as zero-padded matrix rows."""

    rows: np.ndarray
    lengths: np.ndarray

    def sort_keys(self) -> np.ndarray:
        """Return lexicographic sort keys. The length breaks ties between padding and real zero bytes."""
        keys = np.hstack(
            [self.rows, self.lengths.astype(">u2").view(np.uint8).reshape(-1, 2)]
        )
        return keys.view(f"S{keys.shape[1]}").ravel()


class SuffixArray(NamedTuple):
    """Sorted suffixes, each with its string index, offset, LCP length with the previous suffix and preceding byte."""

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray
    left: np.ndarray


class Repeats(NamedTuple):
    """Suffix array intervals, where the `count` suffixes starting at index `first` share a `length`-byte prefix."""

    first: np.ndarray
    count: np.ndarray
    length: np.ndarray


def build_suffix_array(strings: PaddedStrings, min_length: int) -> SuffixArray:
    """Sort the suffixes of at least `min_length` bytes. LCP lengths below `min_length` are recorded as 0."""
    width = strings.rows.shape[1]
    lengths = strings.lengths.astype(np.int64)
    string_ids, offsets = spread(np.zeros_like(lengths), lengths - min_length + 1)
    padded = np.pad(strings.rows, ((0, 0), (0, width - min_length + 1)))
    # One extra column past the longest suffix acts as a sentinel that terminates every comparison.
    suffixes = PaddedStrings(
        sliding_window_view(padded, width + 1, axis=1)[string_ids, offsets],
        lengths[string_ids] - offsets,
    )
    order = np.argsort(suffixes.sort_keys(), kind="stable")
    string_ids = string_ids[order]
    offsets = offsets[order]
    rows = suffixes.rows[order]
    suffix_lengths = suffixes.lengths[order]

    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.append(
        0,
        np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(suffix_lengths[1:], suffix_lengths[:-1]),
        ),
    )
    left_bytes = np.where(
        offsets > 0, padded[string_ids, offsets - 1].astype(np.int16), DIVERSE
    )
    return SuffixArray(
        string_ids, offsets, np.where(lcp >= min_length, lcp, 0), left_bytes
    )


def _diverse_intervals(
    lcp: Sequence[int], left_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield (start, count, length) for each left-diverse interval.

    The stack holds the open intervals, each with the byte that precedes all its suffixes so far, or `DIVERSE`.
    """
    stack = [[0, 0, DIVERSE]]
    for end, (left_byte, next_lcp) in enumerate(
        zip(left_bytes, [*lcp[1:], 0]), start=1
    ):
        start = end - 1
        while next_lcp < stack[-1][0]:
            length, start, interval_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_byte else DIVERSE
            if left_byte == DIVERSE:
                yield start, end - start, length
        if next_lcp > stack[-1][0]:
            stack.append([next_lcp, start, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = DIVERSE


def maximal_repeats(suffixes: SuffixArray, strings: PaddedStrings) -> Repeats:
    """Find the maximal repeats in deduplicated strings, each of which may represent several copies.

    Each full string is therefore also returned as a single-suffix interval, unless a wider interval represents it.
    """
    subtree_ids = np.cumsum(suffixes.common == 0) - 1
    # Skip subtrees whose suffixes are all preceded by the same byte, since they contain no maximal repeat.
    is_diverse = (suffixes.common > 0) & (
        is_run_start(suffixes.left) | (suffixes.left == DIVERSE)
    )
    candidates = np.flatnonzero(np.bincount(subtree_ids, is_diverse)[subtree_ids])
    intervals = _diverse_intervals(
        suffixes.common[candidates].tolist(), suffixes.left[candidates].tolist()
    )
    starts, counts, lengths = np.array(list(intervals), np.int64).reshape(-1, 3).T

    string_lengths = strings.lengths[suffixes.string]
    max_lcp = np.maximum(suffixes.common, np.append(suffixes.common[1:], 0))
    full_strings = np.flatnonzero((suffixes.offset == 0) & (string_lengths > max_lcp))
    return Repeats(
        np.append(candidates[starts], full_strings),
        np.append(counts, np.ones_like(full_strings)),
        np.append(lengths, string_lengths[full_strings]),
    )
