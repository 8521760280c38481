"""Word shingle sets, bitmap signatures and pairwise Jaccard comparison within a tile.

The signature is the parity bitmap of Sandes, Teodoro and Melo (2020): each shingle flips one bit. Shared shingles
cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm.arrays import (
    ArrowColumn,
    Ragged,
    is_run_start,
    lengths_to_offsets,
    split_words,
    spread,
    window_hashes,
)
from holdfast.llm.components import UnionFind

# A tile compares its left rows with its right rows. In diagonal tiles, rows belong to both sides.
LEFT, BOTH, RIGHT = -1, 0, 1

_BATCH_WORDS = 1 << 19


def shingle_sets(column: ArrowColumn, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters."""
    data, offsets = Ragged.from_binary(column)
    lowercased = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    word_ids, vocabulary = split_words(Ragged(lowercased, offsets))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
    )[word_ids.values]
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    sets = [np.empty(0, np.uint64)]
    for start, n_words in zip(word_ids.offsets.tolist(), word_ids.lengths.tolist()):
        if n_words >= shingle_size:
            shingles = np.sort(
                shingle_hashes[start : start + n_words - shingle_size + 1]
            )
            sets.append(shingles[is_run_start(shingles)])
        else:
            sets.append(
                window_hashes(word_hashes[start : start + n_words], max(n_words, 1))
            )
    return Ragged(np.concatenate(sets), np.cumsum([len(shingles) for shingles in sets]))


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a signature with two to four bits per shingle. The width is a power of two to allow XOR-folding."""
    n_bits = max(256, 1 << (2 * len(shingles) - 1).bit_length())
    flip_counts = np.bincount(
        (shingles >> 16).view(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def _fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the width of the narrowest one and stack them as matrix rows."""
    width = min(map(len, bitmaps)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(
                np.frombuffer(signature, np.uint64).reshape(-1, width)
            )
            for signature in bitmaps
        ]
    )


def _meets_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether pairs of sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def find_candidates(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left row with the right rows that could meet the threshold, based on size and bitmap bounds."""
    sides = tile["side"].to_numpy()
    sizes = tile["size"].to_numpy()
    bitmaps = _fold_bitmaps(tile["bitmap"].to_pylist())
    left = np.flatnonzero(sides != RIGHT)
    right = np.flatnonzero(sides != LEFT)
    right_bitmaps = bitmaps[right]
    batch_size = max(1, _BATCH_WORDS // max(right_bitmaps.size, 1))
    for rows in (
        left[start : start + batch_size] for start in range(0, len(left), batch_size)
    ):
        hamming_distances = np.bitwise_count(bitmaps[rows, None] ^ right_bitmaps).sum(
            axis=2, dtype=np.int64
        )
        size_sums = sizes[rows, None] + sizes[right]
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[rows, None], sizes[right]),
        )
        is_redundant = (
            (sides[rows, None] == BOTH)
            & (sides[right] == BOTH)
            & (rows[:, None] >= right)
        )
        is_candidate = (
            _meets_threshold(max_overlap, size_sums, threshold) & ~is_redundant
        )
        for index in np.flatnonzero(is_candidate.any(axis=1)):
            yield rows[index], right[is_candidate[index]]


def _intersection_sizes(
    sets: Ragged, row: int, candidates: np.ndarray, candidate_sizes: np.ndarray
) -> np.ndarray:
    row_shingles = sets.values[sets.offsets[row] : sets.offsets[row + 1]]
    candidate_shingles = sets.values[
        spread(sets.offsets[candidates], candidate_sizes)[1]
    ]
    is_shared = (
        row_shingles.take(
            np.searchsorted(row_shingles, candidate_shingles), mode="clip"
        )
        == candidate_shingles
    )
    return np.add.reduceat(
        is_shared, lengths_to_offsets(candidate_sizes)[:-1], dtype=np.int64
    )


def verified_links(
    tile: pa.Table, threshold: Fraction, spanning_only: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield (left id, right id, similarity) for candidate pairs whose exact Jaccard similarity meets the threshold.

    With `spanning_only`, verify and yield only the edges needed for a spanning forest of the same components.
    """
    sets = Ragged.from_binary(tile["shingles"], np.uint64)
    ids = tile["id"].to_pylist()
    sizes = sets.lengths
    union_find = UnionFind(len(ids))
    for row, candidates in find_candidates(tile, threshold):
        candidates = union_find.apart(row, candidates)
        overlap = _intersection_sizes(sets, row, candidates, sizes[candidates])
        size_sums = sizes[row] + sizes[candidates]
        matches = np.flatnonzero(_meets_threshold(overlap, size_sums, threshold))
        if spanning_only:
            matches = matches[union_find.connect(row, candidates[matches])]
        for index in matches:
            yield ids[row], ids[candidates[index]], overlap[index] / (
                size_sums[index] - overlap[index]
            )
