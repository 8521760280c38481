"""NumPy views of Arrow columns, and vectorized helpers that let tasks avoid Python loops over bytes and words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: ArrowColumn, dtype: np.typing.DTypeLike = np.uint8
    ) -> "Ragged":
        """Reinterpret a binary or string column as rows of `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
        return cls(values, (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    @classmethod
    def from_lists(cls, column: ArrowColumn, missing: float = 0) -> "Ragged":
        """Convert a column of numeric lists. Null lists become empty rows, and null elements become `missing`."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(column).fill_null(missing).to_numpy(),
            lengths_to_offsets(lengths),
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        stride = values.itemsize * int(np.prod(values.shape[1:]))
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64) * stride),
            pa.py_buffer(values.ravel()),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


def as_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a 2D array."""
    return Ragged.from_lists(column).values.reshape(len(column), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Explode ranges into their individual positions and return `(range_indices, positions)`."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def equi_join_indices(
    left_keys: np.ndarray, right_keys: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` where `left_keys[i] == right_keys[j]`, for join keys from 0 to `n_keys - 1`."""
    counts = np.bincount(right_keys, minlength=n_keys)
    left_indices, sorted_positions = spread(
        lengths_to_offsets(counts)[left_keys], counts[left_keys]
    )
    return left_indices, np.argsort(right_keys, kind="stable")[sorted_positions]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_multipliers(n: int) -> np.ndarray:
    """Return `n` deterministic pseudorandom hash multipliers, one per position in a sequence."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of `window_size` hashes into a single hash."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    return sum(
        hashes[i : i + n_windows] * multiplier
        for i, multiplier in enumerate(hash_multipliers(window_size))
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def split_words(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Split texts on whitespace and dictionary-encode the words. Return each text's indices and the dictionary."""
    in_word = is_word_byte(texts.values)
    after_boundary = np.ones(len(in_word) + 1, bool)
    after_boundary[1:] = ~in_word
    after_boundary[texts.offsets] = True
    is_start = in_word & after_boundary[:-1]
    data = texts.values[in_word]
    words = (
        Ragged(data, np.append(np.flatnonzero(is_start[in_word]), len(data)))
        .to_binary()
        .dictionary_encode()
    )
    return (
        Ragged(words.indices.to_numpy(), lengths_to_offsets(texts.count(is_start))),
        words.dictionary,
    )
