"""Extend short, overlapping pieces of repeated text into maximal repeats of any length.

A piece's pattern is the set of its locations, as offsets from its first occurrence. Overlapping or adjacent pieces with
the same pattern are merged into one repeat. The repeat is then extended by the longest common prefix of its
occurrences' continuations, which equals that of their lexicographic minimum and maximum. Both are aggregates, so a
repeat with very many occurrences is never collected into a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    bool_or,
    col,
    collect_list,
    decode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    reverse,
    struct,
    substring,
    when,
    xxhash64,
)

from holdfast.llm.frames import with_aggregates
from holdfast.sources.scratch import materialize_parquet

_INITIAL_EXTENSION_BYTES = 64
_EXTENSION_GROWTH_FACTOR = 16
# This charset decodes each byte to exactly one character.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def _group_by_pattern(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each piece's `start` and `end` at its `pattern`'s first location, and the `shift` of every location."""
    origin = F.min(struct("row", "start"))["start"].alias("origin")
    piece_offsets = with_aggregates(pieces, ["piece"], origin).withColumn(
        "shift", col("start") - col("origin")
    )
    piece_offsets = materialize_parquet(piece_offsets.drop("start"))
    bounds = col("origin").alias("start"), (col("origin") + col("length")).alias("end")
    spans = materialize_parquet(
        piece_offsets.groupBy("piece", *bounds).agg(
            bit_xor(xxhash64("row", "shift")).alias("pattern")
        )
    )
    representatives = spans.groupBy("pattern").agg(F.min("piece").alias("piece"))
    locations = piece_offsets.join(representatives, "piece").select(
        "pattern", "first_id", "id", "row", "shift"
    )
    return spans.drop("piece"), materialize_parquet(locations)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each pattern's overlapping or adjacent spans. They all lie in one text, which bounds the partition size."""
    window = Window.partitionBy("pattern").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    runs = spans.withColumn("opening", run_start).withColumn(
        "start", F.max("opening").over(window)
    )
    return runs.groupBy("pattern", "start").agg(
        F.max("end").alias("end"), bool_or("is_whole").alias("is_whole")
    )


def _common_prefix_length(text_col: str, max_length: int) -> Column:
    """Aggregate texts to their longest common prefix length by binary search. No text may exceed `max_length`."""
    min_text = F.min(text_col)
    max_text = F.max(text_col)

    def extend_prefix(matched_length: Column, step: Column) -> Column:
        candidate_length = matched_length + step
        is_match = (length(min_text) >= candidate_length) & max_text.startswith(
            left(min_text, candidate_length)
        )
        return when(is_match, candidate_length).otherwise(matched_length)

    return aggregate(
        lit([1 << bit for bit in reversed(range(max_length.bit_length()))]),
        lit(0),
        extend_prefix,
    )


def _extend_spans(
    spans: DataFrame, locations: DataFrame, texts: DataFrame, max_extension: int
) -> DataFrame:
    """Extend each span by up to `max_extension` bytes per side. Set `is_whole` if neither side reaches that limit."""
    occurrence = struct("pattern", "start", "end", "shift")
    occurrences_by_row = materialize_parquet(
        spans.join(locations, "pattern")
        .groupBy("row")
        .agg(collect_list(occurrence).alias("occurrences"))
    )
    start = col("start") + col("shift")
    end = col("end") + col("shift")
    left_length = least(start, lit(max_extension))
    context_cols = {
        "before": reverse(
            decode(
                substring("text", start - left_length + 1, left_length),
                _SINGLE_BYTE_CHARSET,
            )
        ),
        "after": decode(
            substring("text", end + 1, max_extension), _SINGLE_BYTE_CHARSET
        ),
    }
    occurrences = (
        texts.join(occurrences_by_row, "row")
        .select("text", inline("occurrences"))
        .withColumns(context_cols)
    )
    match_lengths = occurrences.groupBy("pattern", "start", "end").agg(
        *[
            _common_prefix_length(side, max_extension).alias(side)
            for side in context_cols
        ]
    )
    return match_lengths.select(
        "pattern",
        (col("start") - col("before")).alias("start"),
        (col("end") + col("after")).alias("end"),
        (greatest("before", "after") < max_extension).alias("is_whole"),
    )


def extend_to_maximal_repeats(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each piece to the longest passage shared by all its occurrences, returning one row per occurrence.

    `texts` has a `row` key and a binary `text` column. `pieces` lists every occurrence of each `piece` with its
    `length`, `first_id`, `id`, `row` and `start`. The result has `repeat_id`, `length`, `first_id`, `id` and `start`.

    Each iteration searches 16 times as far as the previous one and processes only repeats that are not yet maximal.
    """
    spans, locations = _group_by_pattern(materialize_parquet(pieces.distinct()))
    pending = materialize_parquet(
        _merge_spans(spans.withColumn("is_whole", lit(False)))
    )
    completed = []
    max_extension = _INITIAL_EXTENSION_BYTES
    while not pending.isEmpty():
        extended = materialize_parquet(
            _merge_spans(_extend_spans(pending, locations, texts, max_extension))
        )
        completed.append(extended.filter("is_whole"))
        pending = extended.filter("NOT is_whole")
        max_extension = max_extension * _EXTENSION_GROWTH_FACTOR
    occurrences = reduce(DataFrame.union, completed, pending).join(locations, "pattern")
    return occurrences.select(
        xxhash64("pattern", "start").alias("repeat_id"),
        (col("end") - col("start")).alias("length"),
        "first_id",
        "id",
        (col("start") + col("shift")).alias("start"),
    )
