"""Text statistics for document quality scoring, computed in a single pass over the full text.

Words are delimited by ASCII whitespace (space, and tab through carriage return). Lines are delimited by line feeds.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from holdfast.llm.arrays import (
    Ragged,
    is_word_byte,
    is_run_start,
    mix64,
    split_words,
    window_hashes,
)
from holdfast.llm.frames import unique_column_name, utf8
from holdfast.llm.workers import prepare_workers

REPEAT_WINDOW = 5
SHORT_WORD = 3

_BYTES = np.arange(256, dtype=np.uint8)
_IS_UTF8_START_BYTE = _BYTES & 0xC0 != 0x80
# Maps each statistic to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
_BYTE_CLASSES = np.column_stack(
    [
        is_word_byte(_BYTES) & _IS_UTF8_START_BYTE,
        *[
            np.isin(_BYTES, list(chars.encode()))
            for chars in _CHARACTER_CLASSES.values()
        ],
    ]
)

STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    *_CHARACTER_CLASSES,
)


def _count_distinct(row_ids: np.ndarray, codes: np.ndarray, n_rows: int) -> np.ndarray:
    pairs = np.sort(row_ids << 32 | codes)
    return np.bincount(pairs[is_run_start(pairs)] >> 32, minlength=n_rows)


def _count_repeated(words: Ragged) -> np.ndarray:
    """Count the words covered by n-grams that occur more than once in the same text."""
    row_ids = words.owners
    ngram_hashes = window_hashes(
        mix64((row_ids + 1 << 32 | words.values).view(np.uint64)), REPEAT_WINDOW
    )
    starts = np.flatnonzero(
        row_ids[: len(ngram_hashes)] == row_ids[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(ngram_hashes[starts])]
    is_first = is_run_start(ngram_hashes[starts])
    is_covered = np.zeros(len(row_ids), bool)
    is_covered[
        starts[~(is_first & np.roll(is_first, -1)), None] + np.arange(REPEAT_WINDOW)
    ] = True
    return words.count(is_covered)


def _count_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(column, b"\n")
    lines = line_lists.flatten()
    row_ids = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    row_ids = row_ids[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    n_lines = np.bincount(row_ids, minlength=len(column))
    return n_lines, n_lines - _count_distinct(row_ids, codes, len(column))


def _compute_statistics(column: pa.Array) -> pa.Array:
    texts = Ragged.from_binary(column)
    words, vocabulary = split_words(texts)
    vocabulary_bytes = Ragged.from_binary(vocabulary)
    is_short = (
        vocabulary_bytes.count(_IS_UTF8_START_BYTE[vocabulary_bytes.values])
        <= SHORT_WORD
    )
    byte_histograms = [
        np.bincount(text, minlength=256)
        for text in np.split(texts.values, texts.offsets[1:-1])
    ]
    counts = [
        words.lengths,
        _count_distinct(words.owners, words.values, len(column)),
        words.count(is_short[words.values]),
        words.count(~is_run_start(words.values) & ~is_run_start(words.owners)),
        _count_repeated(words),
        *_count_lines(column),
        *(np.array(byte_histograms) @ _BYTE_CLASSES)[: len(column)].T,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in counts], STATISTICS
    )


def with_statistics(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the `STATISTICS` columns, all of which are 0 for null or empty text.

    `word_chars` counts code points in words, and `n_short_words` counts words of at most three code points. `n_lines`
    counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts words
    covered by 5-grams repeated within the text, including their first occurrence. `n_doubled_words` counts words equal
    to the preceding word.
    """
    prepare_workers(docs_df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice per row.
    stats_udf = arrow_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    ).asNondeterministic()
    counts_col = unique_column_name(docs_df, "counts")
    stats_df = docs_df.withColumn(counts_col, stats_udf(utf8(text_col)))
    return stats_df.withColumns(
        {name: col(counts_col)[name] for name in STATISTICS}
    ).drop(counts_col)


def smoothed_ratio(
    numerator_col: str, denominator_col: str, pseudocount: int, usual: float = 0.0
) -> Column:
    """Return a ratio of counts, additively smoothed toward the prior `usual` to reduce noise on short texts."""
    return (col(numerator_col) + usual * pseudocount) / (
        col(denominator_col) + pseudocount
    )
