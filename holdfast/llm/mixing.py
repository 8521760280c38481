"""Mix sources to target weights by hash-threshold sampling, using only DataFrame operations.

A source's target is a number of full passes plus a remainder. The remainder is sampled as the documents whose hash is
below a threshold. Histogram refinement finds that threshold without sorting documents: word counts are summed by source
and hash bucket, and only the bucket where the cumulative sum reaches the remainder is split into finer buckets.

A document's hash does not depend on the budget, so mixtures are nested: a larger budget selects a superset of a smaller
one. Only totals are collected to the driver, so there may be any number of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    floor,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.functions.nulls import named
from holdfast.llm.frames import WORD_PATTERN, broadcast_if_small, lookup, word_count
from holdfast.operators.ordering import with_row_number
from holdfast.sources.inputs import create_small_df
from holdfast.sources.scratch import materialize_parquet

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BUCKET_BITS = 10


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup(sources, weights_df, ["source"]).fillna(0.0, ["weight"])
    weight_idx = pmod(col("position") - 1, lit(len(weights))).cast("int")
    ranked = with_row_number(sources, [asc_nulls_last("source")])
    return ranked.withColumn("weight", lit(list(map(float, weights)))[weight_idx]).drop(
        "position"
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_passes: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until no more reach their limit."""
    limit = max_passes * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= limit
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", least(weight * words_per_weight, limit.cast("double"))
            )
        words_per_weight = next_words_per_weight


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find, for each source, the hash threshold below which the total word count is closest to `needed`."""
    rows = lookup(
        doc_sizes.select("source", "hash", "size"),
        broadcast_if_small(remainders),
        ["source"],
    )
    rows = rows.filter("size > 0 AND needed > 0")
    thresholds = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = rows.groupBy(
            "source", "needed", shiftright("hash", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("bucket")
        ) - col("words")
        boundary = materialize_parquet(
            histogram.withColumn("needed", col("needed") - preceding_words).filter(
                "needed BETWEEN 1 AND words"
            )
        )
        include_boundary = (2 * col("needed") >= col("words")).cast("long")
        thresholds.append(
            boundary.filter("low = high").select(
                "source", (col("low") + include_boundary).alias("threshold")
            )
        )
        unresolved_buckets = boundary.filter("low < high").select(
            "source", "needed", "low", "high"
        )
        if unresolved_buckets.isEmpty():
            break
        rows_with_bounds = lookup(
            rows.drop("needed"), broadcast_if_small(unresolved_buckets), ["source"]
        )
        rows = materialize_parquet(
            rows_with_bounds.filter("hash BETWEEN low AND high").drop("low", "high")
        )
    return reduce(DataFrame.union, thresholds)


@dataclass(frozen=True)
class Mixture:
    """A weighted mix with a budget of `budget_share` times the corpus word count and at most `max_passes` per source.

    `weights` is either a mapping, where unlisted sources have weight 0, or a sequence assigned round-robin to the
    sources in code point order, nulls last. If the per-source limits are too low, the mix stays below the budget.
    Documents are never split, so a source misses its target by at most half a document. The same `seed` produces the
    same mix regardless of partitioning.

    A null or blank text has no words and is never sampled, and null counts as its own source. Rows with the same id and
    text are sampled equally often and count as one document at the threshold. Empty input produces an empty mix.
    """

    weights: Weights
    budget_share: float = 1.0
    max_passes: float = 2.0
    seed: int = 0
    id: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget_share, self.max_passes) < 0:
            raise ValueError(
                "There must be a weight, and no weight, budget or limit may be negative"
            )

    def _keys(self) -> list[Column]:
        doc_hash = shiftrightunsigned(
            xxhash64(lit(self.seed), named(self.id), named(self.text)), 64 - _HASH_BITS
        )
        has_word = named(self.text).rlike(WORD_PATTERN)
        return [
            named(self.source).cast("string").alias("source"),
            when(has_word, doc_hash).alias("hash"),
        ]

    def _sized(self, docs: DataFrame) -> DataFrame:
        return materialize_parquet(
            docs.select(
                named(self.id).alias("id"),
                word_count(named(self.text)).alias("size"),
                *self._keys()
            )
        )

    def _with_copies(self, rows: DataFrame, doc_sizes: DataFrame) -> DataFrame:
        sources = materialize_parquet(
            _with_weights(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                self.weights,
            )
        )
        passes = zeroifnull(floor(try_divide("target", "source_size")))
        plan = _with_targets(sources, self.budget_share, self.max_passes).withColumn(
            "passes", passes
        )
        remainder = (
            F.round(col("target") - col("passes") * col("source_size"))
            .cast("long")
            .alias("needed")
        )
        plan = materialize_parquet(
            lookup(
                plan,
                _compute_sampling_thresholds(
                    doc_sizes, plan.select("source", remainder)
                ),
                ["source"],
            )
        )
        n_copies = col("passes") + (col("hash") < zeroifnull("threshold")).cast("long")
        return lookup(rows, broadcast_if_small(plan), ["source"]).withColumn(
            "copies", zeroifnull(n_copies)
        )

    def account(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `size` in words, its source's `source_size` and `target`, and number of `copies`."""
        doc_sizes = self._sized(docs)
        rows_with_copies = self._with_copies(doc_sizes, doc_sizes)
        return rows_with_copies.select(
            col("id").alias(self.id), "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row as many times as it is sampled, preserving all columns regardless of their names."""
        rows = docs.select(
            struct(*map(named, docs.columns)).alias("row"), *self._keys()
        )
        rows_with_copies = self._with_copies(rows, self._sized(docs))
        return rows_with_copies.select(
            inline(array_repeat("row", col("copies").cast("int")))
        )
