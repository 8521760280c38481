"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state that accepts any
byte and applies each merge `u v -> w` in rank order:

- every state with an outgoing arc `u` gains an arc `w` to the target of `v`;
- arcs `u` are redirected to a copy of their target with no arc `v`, because `u v` would have been merged.

All arcs with the same label have the same target, so states are identified by that label. A state without an arc `v`
never gains the arcs that later merges derive from `v`. The transition table's columns are ordered so that these form a
contiguous range, and each row stores only the boundaries of its missing ranges. This takes megabytes, whereas a dense
table would be quadratic in the vocabulary size.
"""

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

from holdfast.llm.arrays import Ragged, lengths_to_offsets

Merge = tuple[int, int, int]

_START = -1
# A vectorized batch takes as many steps as its longest word, so words over this many bytes are encoded individually.
_MAX_LOCKSTEP_LENGTH = 64


def _order_columns(
    byte_tokens: Sequence[int], merges: Sequence[Merge], n_tokens: int
) -> tuple[list[int], list[int]]:
    """Return the first and last column of each token's range. The token itself comes last, after its extensions."""
    widths = [1] * n_tokens
    for left, _, merged in reversed(merges):
        widths[left] += widths[merged]
    starts = [0] * n_tokens
    next_free = [0] * n_tokens
    position = 0
    for token in byte_tokens:
        starts[token] = next_free[token] = position
        position += widths[token]
    for left, _, merged in merges:
        starts[merged] = next_free[merged] = next_free[left]
        next_free[left] += widths[merged]
    return starts, [start + width - 1 for start, width in zip(starts, widths)]


class TokenAutomaton:
    """A BPE automaton. The vocabulary must cover every byte, and each merge must build a new token from known ones."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        self._size = max(vocabulary.values()) + 1
        byte_tokens = [vocabulary[bytes([byte])] for byte in range(256)]
        encoded_merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        range_starts, self._column = _order_columns(
            byte_tokens, encoded_merges, self._size
        )
        self._missing = dict.fromkeys([_START, *byte_tokens], array("I"))
        unreachable = set()
        for left, right, merged in encoded_merges:
            if (
                left not in self._missing
                or right not in self._missing
                or merged in self._missing
            ):
                raise ValueError(
                    "Each merge must make a new token out of bytes or the results of earlier merges"
                )
            self._missing[merged] = self._missing[right]
            if unreachable.isdisjoint((left, right)) and self._has_arc(left, right):
                self._drop_arcs(left, range_starts[right], self._column[right] + 1)
            else:
                unreachable.add(merged)
            range_starts[left] = self._column[merged] + 1
        reachable = {
            label: token
            for label, token in vocabulary.items()
            if token in self._missing
        }
        reachable = {
            label: token
            for label, token in reachable.items()
            if token not in unreachable
        }
        self._trie = self._spell(reachable)
        # For each token, store its byte length and the longest token that is a proper prefix of it.
        self._length, self._shorter = np.zeros(self._size, np.int32), np.full(
            self._size, _START, np.int32
        )
        for label, token in reachable.items():
            prefixes = (label[:end] for end in range(len(label) - 1, 0, -1))
            self._length[token] = len(label)
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _START,
            )

    def _has_arc(self, state: int, token: int) -> bool:
        return not bisect_right(self._missing[state], self._column[token]) & 1

    def _drop_arcs(self, state: int, start: int, end: int) -> None:
        row = self._missing[state]
        index = bisect_right(row, start)
        self._missing[state] = row[:index] + array("I", [start, end]) + row[index:]

    def _spell(self, tokens: Mapping[bytes, int]) -> dict[int, int]:
        """Build a byte-level trie of the arc labels. Terminal nodes use their token's ID as the node ID."""
        nodes = {b"": _START, **tokens}
        for label in tokens:
            for end in range(1, len(label)):
                nodes.setdefault(label[:end], self._size + len(nodes))
        return {
            nodes[prefix[:-1]] << 8 | prefix[-1]: node
            for prefix, node in nodes.items()
            if prefix
        }

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the tokens round-trip when decoded and re-encoded as one word. Assumes each is reachable."""
        return all(map(self._has_arc, [_START, *tokens], tokens))

    def encode(self, word: bytes) -> list[int]:
        """Encode a word by finding the unique path whose labels concatenate to it.

        Each prefix also has a unique path, so the search visits each position at most once and runs in linear time.
        """
        path, candidates, position = [_START], [], 0
        get_child = self._trie.get
        missing = self._missing
        columns = self._column
        vocab_size = self._size
        while position < len(word):
            node, depth = _START, len(path)
            while (
                position < len(word)
                and (node := get_child(node << 8 | word[position])) is not None
            ):
                position += 1
                if node < vocab_size:
                    candidates.append((depth, position, node))
            # Take the longest match with an arc from the current state, backtracking when none remains.
            depth, position, token = candidates.pop()
            while bisect_right(missing[path[depth - 1]], columns[token]) & 1:
                depth, position, token = candidates.pop()
            path[depth:] = [token]
        return path[1:]

    @cached_property
    def _byte_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie as a two-level lookup table, indexed by nibble to save memory. Missing transitions are negative."""
        keys, targets = np.array(list(self._trie.items())).T
        upper_keys, rows = np.unique(keys >> 4, return_inverse=True)
        upper = np.zeros(targets.max() + 2 << 4, np.int32)
        lower = np.full(len(upper_keys) + 1 << 4, -1, np.int32)
        upper[keys >> 4] = rows + 1 << 4
        lower[upper[keys >> 4] | keys & 15] = targets
        return upper, lower

    @cached_property
    def _arc_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The concatenated range boundaries of the distinct rows, each state's row offset, and each token's column."""
        row_offsets = np.zeros(self._size + 1, np.int64)
        rows = {}
        for state, row in self._missing.items():
            row_offsets[state] = rows.setdefault(row.tobytes(), len(rows) * self._size)
        bounds = np.concatenate(
            [
                np.frombuffer(row, np.uintc) + np.int64(offset)
                for row, offset in rows.items()
            ]
        )
        return bounds, row_offsets, np.array(self._column)

    def _longest_labels(
        self, data: np.ndarray, position: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the longest matching token at each position."""
        upper, lower = self._byte_table
        longest = np.empty_like(position)
        indices = np.arange(len(position))
        node = np.full(len(position), _START)
        while len(indices):
            byte = data[position]
            node = lower[upper[node << 4 | byte >> 4] | byte & 15]
            terminal = np.flatnonzero((node >= 0) & (node < self._size))
            longest[indices[terminal]] = node[terminal]
            active = np.flatnonzero((node >= 0) & (position + 1 < end))
            indices = indices[active]
            node = node[active]
            position = position[active] + 1
            end = end[active]
        return longest

    def encode_many(self, words: Ragged) -> Ragged:
        """Encode a batch of words using a vectorized version of the search in `encode`."""
        data, (bounds, row_offsets, columns) = words.values, self._arc_table
        start, end, is_long = (
            words.offsets[:-1],
            words.offsets[1:],
            words.lengths > _MAX_LOCKSTEP_LENGTH,
        )
        token_by_end = np.full(len(data) + 1, _START, np.int32)
        for word_start, word_end in zip(start[is_long], end[is_long]):
            path = self.encode(data[word_start:word_end].tobytes())
            token_by_end[word_start + np.cumsum(self._length[path])] = path

        start, end = (
            offsets[~is_long & (words.lengths > 0)] for offsets in (start, end)
        )
        position, token = start, self._longest_labels(data, start, end)
        while len(position):
            state = np.where(position > start, token_by_end[position], _START)
            backtrack = token == _START
            advance = ~backtrack & (
                np.searchsorted(
                    bounds, row_offsets[state] + columns[token], side="right"
                )
                & 1
                == 0
            )
            token_by_end[position[backtrack]] = _START
            position = (
                position
                + advance * self._length[token]
                - backtrack * self._length[state]
            )
            token_by_end[position[advance]] = token[advance]
            token = self._shorter[np.where(backtrack, state, token)]
            active = np.flatnonzero(position < end)
            start, end, position, token, advance = (
                values[active] for values in (start, end, position, token, advance)
            )
            token[advance] = self._longest_labels(data, position[advance], end[advance])
        is_token_end = token_by_end[1:] != _START
        return Ragged(
            token_by_end[1:][is_token_end],
            lengths_to_offsets(words.count(is_token_end)),
        )
