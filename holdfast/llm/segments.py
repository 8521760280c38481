"""Split texts into overlapping segments so that identical passages can be colocated without sorting the corpus.

The anchor of a window is its half-length substring with the lowest hash (a minimizer; Roberts et al., 2004). It depends
only on the window's bytes, so identical windows have identical anchors. Adjacent windows usually share an anchor, and
each such run of windows forms a segment. Every window of a text belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import Ragged, hash_multipliers, mix64, spread
from holdfast.llm.suffix_array import PaddedStrings

MIN_WINDOW = 16

_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Segments(NamedTuple):
    """Byte ranges in a block. Segments that may contain an identical window have the same partition key, `route`."""

    start: np.ndarray
    length: np.ndarray
    route: np.ndarray

    def take(self, selector: np.ndarray) -> "Segments":
        return Segments(*(field[selector] for field in self))


def max_segment_length(window: int) -> int:
    return 2 * window - window // 2


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes starting at each position as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def _find_anchors(chunk: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each window's anchor (leftmost on ties) and the hash at every position."""
    anchor_length = window // 2
    words = _sliding_uint64_view(chunk).copy()
    n = len(chunk) - anchor_length + 1
    offsets = [*range(0, anchor_length - 8, 8), anchor_length - 8]
    hashes = sum(
        words[offset : offset + n] * factor
        for offset, factor in zip(offsets, hash_multipliers(len(offsets)))
    )
    minimizers = hashes & ~_POSITION_MASK | np.arange(n, dtype=np.uint64)
    n_covered = 1
    n_candidates = window - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    return (minimizers & _POSITION_MASK).view(np.int64), hashes


def split_into_segments(texts: Ragged, window: int) -> Segments:
    """Split the texts into segments, ordered by position and keyed by anchor hash."""
    n_windows = max(len(texts.values) - window + 1, 0)
    crosses_boundary = np.zeros(len(texts.values), bool)
    for shift in range(1, window):
        crosses_boundary[texts.offsets[texts.offsets >= shift] - shift] = True

    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    prev_anchor = -1
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        positions, chunk_hashes = _find_anchors(
            texts.values[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], window
        )
        anchors = np.where(
            crosses_boundary[chunk_start : chunk_start + len(positions)],
            -1,
            positions + chunk_start,
        )
        run_starts = np.flatnonzero(np.diff(anchors, prepend=prev_anchor) != 0)
        starts.append(run_starts + chunk_start)
        hashes.append(chunk_hashes[positions[run_starts]])
        prev_anchor = anchors[-1]
    start = np.concatenate(starts)
    runs = Segments(
        start,
        np.diff(start, append=n_windows) + window - 1,
        mix64(np.concatenate(hashes)),
    )
    return runs.take(~crosses_boundary[start])


def _iter_uint64_words(data: np.ndarray, start: np.ndarray, length: np.ndarray):
    """Yield uint64 words that cover each byte range. Trailing words overlap to avoid reading past the range's end."""
    for offset in range(0, length.max(initial=0), 8):
        yield _sliding_uint64_view(data)[start + np.minimum(offset, length - 8)]


def _content_hashes(
    data: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    hashes = length.astype(np.uint64)
    for words in _iter_uint64_words(data, start, length):
        hashes = mix64(hashes + words)
    return hashes


def split_into_windows(
    data: np.ndarray, segments: Segments, split_mask: np.ndarray, window: int
) -> Segments:
    """Replace the segments selected by `split_mask` with their individual windows, keyed by content hash."""
    start = spread(
        segments.start[split_mask], segments.length[split_mask] - window + 1
    )[1]
    length = np.full(len(start), window)
    windows = Segments(start, length, _content_hashes(data, start, length))
    return Segments(*map(np.concatenate, zip(segments.take(~split_mask), windows)))


def deduplicate_segments(
    data: np.ndarray, segments: Segments
) -> tuple[Segments, np.ndarray]:
    """Deduplicate by content. Return the distinct segments, sorted by route, and each input segment's index into them."""
    sort_keys = (
        segments.route >> 32 << 32
        | _content_hashes(data, segments.start, segments.length) >> 32
    )
    order = np.argsort(sort_keys, kind="stable")
    start = segments.start[order]
    length = segments.length[order]
    differs_from_prev = np.diff(length, prepend=0) != 0
    for words in _iter_uint64_words(data, start, length):
        differs_from_prev[1:] |= words[1:] != words[:-1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(differs_from_prev) - 1
    return segments.take(order[differs_from_prev]), inverse


def extract_segment_bytes(
    data: np.ndarray, segments: Segments, window: int
) -> PaddedStrings:
    width = max_segment_length(window)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[segments.start]
    rows[np.arange(width) >= segments.length[:, None]] = 0
    return PaddedStrings(rows, segments.length.astype(np.uint16))
