"""Exact substring deduplication: find passages shared across documents and keep them only in the first.

A suffix array over the whole corpus would not fit on one machine, so it is built in independent partitions:

1. Blocks of documents are split into segments, and `Census` finds the anchors that occur in more than one document.
2. Each block sends its distinct segments with such an anchor to the anchor's bucket. A hot anchor would skew its
   bucket, so its segments are split into single windows and partitioned by content hash.
3. Each bucket builds the enhanced suffix array of its segments and responds with their maximal repeats.
4. Each block maps the repeats back to all their occurrences in its documents.

Hashes are used only for partitioning; matches always compare the bytes. The texts are shuffled once, and that shuffle
is reused in steps 1, 2 and 4. A repeat longer than a segment is found as overlapping fragments. These are sufficient
for removal; to list the repeats, `passages` merges them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.nulls import named
from holdfast.llm import segments as seg
from holdfast.llm.arrays import (
    Ragged,
    is_run_start,
    equi_join_indices,
    lengths_to_offsets,
    mix64,
    spread,
)
from holdfast.llm.census import REPORTS, Census
from holdfast.llm.frames import utf8
from holdfast.llm.packets import PacketType
from holdfast.llm.passages import extend_to_maximal_repeats
from holdfast.llm.suffix_array import PaddedStrings, build_suffix_array, maximal_repeats
from holdfast.llm.workers import prepare_workers

MIN_LENGTH = 50
HOT_ANCHOR_THRESHOLD = 8192

_MAX_WINDOW = 1000
_MAX_ID = np.iinfo(np.int64).max
_SUFFIX_BATCH_BYTES = 8 << 20
# Segment packets also have a `text` column holding the concatenated bytes of their segments.
_SEGMENTS = PacketType(
    size=pa.int16(), lane=pa.int8(), owner=pa.int64(), shared=pa.bool_()
)
# `place` is the index of the repeat's segment within the original segment packet.
_REPEATS = PacketType(
    place=pa.int32(),
    offset=pa.int16(),
    length=pa.int16(),
    first_id=pa.int64(),
    label=pa.int64(),
)


class _Block(NamedTuple):
    """A block's documents, sorted deterministically regardless of shuffle order."""

    rows: pa.Table
    ids: np.ndarray
    texts: Ragged

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        return cls(
            rows,
            rows["id"].fill_null(_MAX_ID).to_numpy(),
            Ragged.from_binary(rows["text"]),
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, side="right") - 1


class _Occurrences(NamedTuple):
    """Locations of repeats in a block's bytes. `label` is a content hash, computed only in listing mode."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first_id: np.ndarray
    label: np.ndarray


def _aggregate_owners(
    group: np.ndarray, n_groups: int, ids: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's minimum id and whether it spans multiple ids, given the same two values per member."""
    min_ids = np.full(n_groups, _MAX_ID)
    np.minimum.at(min_ids, group, ids)
    return min_ids, np.bincount(group, shared | (ids != min_ids[group]), n_groups) > 0


@dataclass(frozen=True)
class _RepeatSearch:
    """The per-block and per-bucket steps of the repeat search."""

    census: Census
    window: int
    hot_anchor: int
    listing: bool

    def report_anchors(self, block_id: int, block: _Block) -> pa.Table:
        segments = seg.split_into_segments(block.texts, self.window)
        rows = block.row_at(segments.start).view(np.uint64)
        _, unique_idx = np.unique(segments.route + mix64(rows), return_index=True)
        return self.census.report(block_id, segments.route[unique_idx])

    def _candidates(self, block: _Block, packets: pa.Table) -> seg.Segments:
        segments = seg.split_into_segments(block.texts, self.window)
        counts = self.census.counts(packets, segments.route)
        is_hot = counts[counts > 1] > self.hot_anchor
        return seg.split_into_windows(
            block.texts.values, segments.take(counts > 1), is_hot, self.window
        )

    def send_segments(
        self, block_id: int, block: _Block, packets: pa.Table
    ) -> pa.Table:
        segments = self._candidates(block, packets)
        distinct, inverse = seg.deduplicate_segments(block.texts.values, segments)
        ids = block.ids[block.row_at(segments.start)]
        owner, shared = _aggregate_owners(
            inverse, len(distinct.start), ids, np.zeros(len(ids), bool)
        )
        text, size = seg.extract_segment_bytes(
            block.texts.values, distinct, self.window
        )
        buckets = self.census.bucket_of(distinct.route)
        lane = distinct.route.astype(np.int8)
        requests = _SEGMENTS.pack(
            buckets, block_id, size=size, lane=lane, owner=owner, shared=shared
        )
        # Segments are sorted by route, and therefore by bucket.
        packet_offsets = lengths_to_offsets(size)[
            Ragged.from_lists(requests["size"]).offsets
        ]
        return requests.append_column(
            "text",
            Ragged(
                text[np.arange(text.shape[1]) < size[:, None]], packet_offsets
            ).to_binary(),
        )

    def _shared_repeats(
        self, candidates: PaddedStrings, owner: np.ndarray, shared: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return all occurrences in `candidates` of maximal repeats shared by more than one id."""
        _, unique_idx, inverse = np.unique(
            candidates.sort_keys(), return_index=True, return_inverse=True
        )
        strings = PaddedStrings(
            candidates.rows[unique_idx], candidates.lengths[unique_idx]
        )
        owner, shared = _aggregate_owners(inverse, len(unique_idx), owner, shared)
        suffixes = build_suffix_array(strings, self.window)
        repeats = maximal_repeats(suffixes, strings)

        repeat_idx, suffix_idx = spread(repeats.first, repeats.count)
        string_idx = suffixes.string[suffix_idx]
        first_id, has_multiple_ids = _aggregate_owners(
            repeat_idx, len(repeats.first), owner[string_idx], shared[string_idx]
        )
        repeat_idx, suffix_idx = (
            repeat_idx[has_multiple_ids[repeat_idx]],
            suffix_idx[has_multiple_ids[repeat_idx]],
        )
        labels = np.zeros(len(first_id), np.uint64)
        if self.listing:
            spans = zip(
                suffixes.string[repeats.first],
                suffixes.offset[repeats.first],
                repeats.length,
            )
            labels[:] = [
                xxhash.xxh3_64_intdigest(strings.rows[row, start : start + n])
                for row, start, n in spans
            ]
        match_idx, entry_idx = equi_join_indices(
            suffixes.string[suffix_idx], inverse, len(unique_idx)
        )
        repeat_idx = repeat_idx[match_idx]
        suffix_idx = suffix_idx[match_idx]
        return (
            entry_idx,
            suffixes.offset[suffix_idx],
            repeats.length[repeat_idx],
            first_id[repeat_idx],
            labels[repeat_idx],
        )

    def answer_segments(self, bucket: int, packets: pa.Table) -> pa.Table:
        entries = _SEGMENTS.unpack(packets)
        block, lane, owner, shared = (
            entries[name].to_numpy() for name in ("block", "lane", "owner", "shared")
        )
        size = entries["size"].to_numpy()
        idx_in_packet = spread(0, Ragged.from_lists(packets["size"]).lengths)[1]
        text = np.zeros((len(entries), seg.max_segment_length(self.window)), np.uint8)
        text[np.arange(text.shape[1]) < size[:, None]] = Ragged.from_binary(
            packets["text"]
        ).values
        # Segments with different routes share no window, so a bucket can be sorted in batches by lane (the route's low byte).
        n_batches = (
            1
            + int((size - (self.window - 1)).sum())
            * text.shape[1]
            // _SUFFIX_BATCH_BYTES
        )
        batch_ids = lane.view(np.uint8).astype(np.int64) % n_batches
        results = []
        for batch_rows in (
            np.flatnonzero(batch_ids == batch_id) for batch_id in np.unique(batch_ids)
        ):
            entry_idx, *fields = self._shared_repeats(
                PaddedStrings(text[batch_rows], size[batch_rows]),
                owner[batch_rows],
                shared[batch_rows],
            )
            results.append((batch_rows[entry_idx], *fields))
        entry_idx, offset, length, first_id, label = map(np.concatenate, zip(*results))
        # A repeat is never removed from its first document, so those occurrences are needed only in listing mode.
        selected = np.flatnonzero(
            self.listing | shared[entry_idx] | (owner[entry_idx] > first_id)
        )
        selected = selected[np.argsort(entry_idx[selected], kind="stable")]
        entry_idx, offset, length, first_id, label = (
            field[selected] for field in (entry_idx, offset, length, first_id, label)
        )
        block, idx_in_packet, label = (
            block[entry_idx],
            idx_in_packet[entry_idx],
            label.view(np.int64),
        )
        return _REPEATS.pack(
            bucket,
            block,
            place=idx_in_packet,
            offset=offset,
            length=length,
            first_id=first_id,
            label=label,
        )

    def place_repeats(self, block: _Block, packets: pa.Table) -> _Occurrences:
        segments = self._candidates(block, packets)
        distinct, inverse = seg.deduplicate_segments(block.texts.values, segments)
        responses = _REPEATS.unpack(packets)
        buckets = self.census.bucket_of(distinct.route).astype(np.int32)
        distinct_idx = (
            np.searchsorted(buckets, responses["bucket"].to_numpy())
            + responses["place"].to_numpy()
        )
        segment_idx, response_idx = equi_join_indices(
            inverse, distinct_idx, len(buckets)
        )
        fields = responses.select(["offset", "length", "first_id", "label"]).columns
        offset, length, first_id, label = (
            field.to_numpy()[response_idx] for field in fields
        )
        row = block.row_at(segments.start)[segment_idx]
        start = segments.start[segment_idx] + offset
        return _Occurrences(row, start, length, first_id, label)


def _search_repeats(
    df: DataFrame,
    window: int,
    hot_anchor: int,
    build_output: Callable[[_Block, _Occurrences], pa.Table],
    schema: StructType,
    listing: bool = False,
) -> DataFrame:
    """Find repeats in `df` (`id`, `text` and any other columns) and apply `build_output` to each block and its repeats."""
    if not seg.MIN_WINDOW <= window <= _MAX_WINDOW:
        raise ValueError(f"min_length must be from {seg.MIN_WINDOW} to {_MAX_WINDOW}")
    prepare_workers(df.sparkSession)
    census = Census.sized_for(df, octet_length("text"))
    search = _RepeatSearch(census, window, hot_anchor, listing)
    arrow_schema = to_arrow_schema(schema)

    def group_by_block():
        return df.withColumn("block", census.block_of(xxhash64("id", "text"))).groupBy(
            "block"
        )

    def emit_anchors(key, documents):
        return search.report_anchors(key[0].as_py(), _Block.of(documents))

    def emit_segments(key, documents, packets):
        return search.send_segments(key[0].as_py(), _Block.of(documents), packets)

    def find_bucket_repeats(key, packets):
        return search.answer_segments(key[0].as_py(), packets)

    def finalize_block(documents, packets):
        block = _Block.of(documents)
        return build_output(block, search.place_repeats(block, packets)).cast(
            arrow_schema
        )

    counts = census.answers(group_by_block().applyInArrow(emit_anchors, REPORTS.schema))
    requests = (
        group_by_block()
        .cogroup(counts.groupBy("block"))
        .applyInArrow(emit_segments, _SEGMENTS.schema.add("text", "binary"))
    )
    responses = requests.groupBy("bucket").applyInArrow(
        find_bucket_repeats, _REPEATS.schema
    )
    packets = counts.unionByName(responses, allowMissingColumns=True)
    return (
        group_by_block()
        .cogroup(packets.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def _shortest_enclosing_repeats(occurrences: _Occurrences, window: int) -> _Occurrences:
    """Return the shortest repeat enclosing each window, which is the one that occurs wherever the window does."""
    order = np.argsort(occurrences.length, kind="stable")
    enclosing_idx, position = spread(
        occurrences.start[order],
        occurrences.length[order].astype(np.int64) - window + 1,
    )
    selected = order[
        np.unique(enclosing_idx[np.unique(position, return_index=True)[1]])
    ]
    return _Occurrences(*(field[selected] for field in occurrences))


def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    id: str = "doc_id",
    text: str = "text",
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """List all occurrences of maximal repeats of at least `min_length` UTF-8 bytes shared by more than one id.

    Each shared substring of `min_length` bytes yields one repeat: the longest enclosing passage common to all its
    occurrences, with no length limit. Repeats may nest, e.g. when two copies of a text share a line with a third text.
    A passage made up only of more frequent repeats is not listed separately, so there is at most one row per byte of
    the corpus.

    Returns `repeat_id`, `length`, `first_id` (the smallest id containing the repeat), the id column and the byte offset
    `start`. Rows with the same id and text are deduplicated, and other columns are ignored. See `remove_repeats` for
    `hot_anchor` and all other edge cases.
    """
    schema = StructType.fromDDL(
        "piece long, length long, first_id long, id long, row long, start long"
    )

    def list_fragments(block: _Block, occurrences: _Occurrences) -> pa.Table:
        occurrences = _shortest_enclosing_repeats(occurrences, min_length)
        keys = block.rows.select(["id", "row"]).take(occurrences.row)
        start = occurrences.start - block.texts.offsets[occurrences.row]
        return pa.table(
            [
                occurrences.label,
                occurrences.length,
                occurrences.first_id,
                *keys.columns,
                start,
            ],
            schema.names,
        )

    df = docs.select(named(id).cast("long").alias("id"), utf8(text).alias("text"))
    df = df.withColumn("row", xxhash64("id", "text"))
    fragments = _search_repeats(
        df, min_length, hot_anchor, list_fragments, schema, listing=True
    )
    return extend_to_maximal_repeats(fragments, df.drop("id")).withColumnRenamed(
        "id", id
    )


def _align_to_char_boundary(
    texts: Ragged, row: np.ndarray, position: np.ndarray, step: int
) -> np.ndarray:
    is_continuation_byte = np.append(texts.values & 0xC0 == 0x80, False)
    limit = texts.offsets[row + (step > 0)]
    for _ in range(3):
        position = position + step * (
            is_continuation_byte[position] & (position != limit)
        )
    return position


def _remove_repeated_spans(
    block: _Block, occurrences: _Occurrences, whole_characters: bool
) -> tuple[pa.Array, pa.Array]:
    """Remove repeats that also occur under a smaller id. Return each document's remaining bytes and removed spans."""
    duplicate_idx = np.flatnonzero(block.ids[occurrences.row] > occurrences.first_id)
    duplicate_idx = duplicate_idx[
        np.argsort(occurrences.start[duplicate_idx], kind="stable")
    ]
    row = occurrences.row[duplicate_idx]
    start = occurrences.start[duplicate_idx]
    end = occurrences.start[duplicate_idx] + occurrences.length[duplicate_idx]
    if whole_characters:
        start = _align_to_char_boundary(block.texts, row, start, -1)
        end = _align_to_char_boundary(block.texts, row, end, 1)
    end = np.maximum.accumulate(end)
    is_span_start = is_run_start(row) | (start > np.roll(end, 1))
    row = row[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]

    data, offsets = block.texts
    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    first_span = np.searchsorted(row, np.arange(len(offsets)))
    remaining = Ragged(
        data[keep_mask], offsets - lengths_to_offsets(end - start)[first_span]
    )
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return remaining.to_binary(), pa.ListArray.from_arrays(
        first_span.astype(np.int32), spans
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    id: str = "doc_id",
    text: str = "text",
    whole_characters: bool = False,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes that also occurs in a document with a smaller id.

    The text column is replaced by `kept`, the remaining bytes, and `removed`, the maximal removed spans as byte offsets
    `start` and `end` (exclusive). Substrings are matched on the original input and never cross documents. A span may
    start or end inside a multi-byte character; `whole_characters` removes the entire character, so that `kept` is valid
    UTF-8. `hot_anchor` only mitigates skew and does not affect the result.

    Returns one row per input row, so an empty input gives an empty result. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and null ids sort last. Each text is processed in full by one task,
    regardless of length. Other columns are passed through, unless they are named `kept` or `removed`.
    """
    passthrough_cols = docs.drop(text, "kept", "removed").columns
    aliases = [f"column_{i}" for i in range(len(passthrough_cols))]
    df = docs.select(
        named(id).cast("long"), utf8(text), *map(named, passthrough_cols)
    ).toDF("id", "text", *aliases)
    added_schema = StructType.fromDDL(
        "kept binary, removed array<struct<start: long, end: long>>"
    )
    schema = StructType([*df.select(*aliases).schema.toNullable(), *added_schema])

    def deduplicate_block(block: _Block, occurrences: _Occurrences) -> pa.Table:
        return pa.table(
            [
                *block.rows.select(aliases).columns,
                *_remove_repeated_spans(block, occurrences, whole_characters),
            ],
            schema.names,
        )

    return _search_repeats(df, min_length, hot_anchor, deduplicate_block, schema).toDF(
        *passthrough_cols, *added_schema.names
    )
