"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Fixed thresholds on symbols or capitals do not generalize across kinds of text. Thresholds are therefore derived per
group, using a robust estimate that low-quality documents cannot skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from holdfast.functions.nulls import named
from holdfast.llm.frames import broadcast_if_small, lookup, unique_column_name
from holdfast.llm.gaussian import squared_distance
from holdfast.llm.robust import SUPPORT_FRACTION, chi_square_quantile, robust_estimates
from holdfast.llm.statistics import smoothed_ratio, with_statistics
from holdfast.sources.scratch import materialize_parquet

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
FALSE_POSITIVE_RATE = 1e-4
MIN_GROUP_SIZE = 5

GROUP_COLUMNS = ("lang", "source")


def _scaled_features() -> list[Column]:
    """Return transformed ratio features, each scaled so that a difference of 1 is negligible.

    Document length is excluded: a long document is unusual but not low quality.
    """
    return [
        log(smoothed_ratio("word_chars", "n_words", 20, usual=5)) / 0.12,
        sqrt(smoothed_ratio("n_short_words", "n_words", 20, usual=0.3)) / 0.08,
        sqrt(smoothed_ratio("n_doubled_words", "n_words", 20)) / 0.08,
        sqrt(smoothed_ratio("n_symbols", "word_chars", 50)) / 0.045,
        sqrt(smoothed_ratio("n_capitals", "word_chars", 50, usual=0.03)) / 0.07,
        sqrt(smoothed_ratio("n_digits", "word_chars", 50)) / 0.12,
        sqrt(smoothed_ratio("n_exclamations", "word_chars", 50)) / 0.06,
        sqrt(smoothed_ratio("n_dup_lines", "n_lines", 5)) / 0.16,
    ]


def _group_key(by: Sequence[str]) -> Column:
    return xxhash64(
        to_json(array(lit(""), *[named(name).cast("string") for name in by]))
    )


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


@dataclass(frozen=True)
class QualityRules:
    """Per-group outlier model, fitted on and applied to the output of `with_statistics`."""

    by: Sequence[str]
    estimates: DataFrame

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        by: Sequence[str] = GROUP_COLUMNS,
        support: float = SUPPORT_FRACTION,
    ) -> "QualityRules":
        """Fit on all rows that pass the base rules, including duplicates. A null key forms its own group."""
        features = _scaled_features()
        vectors = stats_df.filter(~_fails_base_rules()).select(
            _group_key(by).alias("group"), array(*features).alias("x")
        )
        estimates = robust_estimates(
            materialize_parquet(vectors), len(features), support
        )
        return cls(
            by,
            estimates.filter(col("n_rows") >= MIN_GROUP_SIZE).select(
                "group", "whitening"
            ),
        )

    def judge(
        self, stats_df: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
    ) -> DataFrame:
        """Add `base_failed`, the squared Mahalanobis `distance` from the row's group, and `kept`.

        A text fails the base rules if it has fewer than ten words (including null and empty texts) or if more than 20%
        of its words are in repeated windows. Other rows are kept unless their distance exceeds the chi-square quantile
        at `1 - false_positive_rate`. Groups with fewer than five training rows get a null distance and skip the outlier
        check. Returns one row per input row, so an empty input gives an empty result.
        """
        features = _scaled_features()
        group_col = unique_column_name(stats_df, "group")
        whitening_col = unique_column_name(stats_df, "matrix")
        estimates = broadcast_if_small(self.estimates.toDF(group_col, whitening_col))
        df = lookup(
            stats_df.withColumn(group_col, _group_key(self.by)), estimates, [group_col]
        )
        distance = squared_distance(array(*features), col(whitening_col))
        df = df.withColumns(
            {"base_failed": _fails_base_rules(), "distance": distance}
        ).drop(group_col, whitening_col)
        is_inlier = coalesce("distance", lit(0)) <= chi_square_quantile(
            1 - false_positive_rate, len(features)
        )
        return df.withColumn("kept", ~col("base_failed") & is_inlier)


def keep_quality_documents(
    docs: DataFrame, by: Sequence[str] = GROUP_COLUMNS, text: str = "text"
) -> DataFrame:
    """Fit quality rules on `docs` and return the passing rows unchanged. Texts are read twice, not materialized."""
    keys = [f"key_{i}" for i in range(len(by))]
    df = docs.select(
        struct(*map(named, docs.columns)), named(text), *map(named, by)
    ).toDF("row", "text", *keys)
    stats_df = with_statistics(df)
    return (
        QualityRules.fit(stats_df, keys).judge(stats_df).filter("kept").select("row.*")
    )
