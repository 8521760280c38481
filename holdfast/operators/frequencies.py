"""Counts, shares and rates per category. Ranking ties are broken by value, in ascending code point order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, when

from holdfast.functions.nulls import number, percent, sum_or_zero
from holdfast.operators.ordering import with_row_number
from holdfast.operators.reshape import melt_text
from holdfast.sources.scratch import checkpoint_df


def distinct_value_counts(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct value of each column, including null."""
    return (
        melt_text(df, variables)
        .groupBy("variable", "value")
        .agg(count("*").alias("n_rows"))
    )


def value_shares(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return each value's count, percentage of all rows and rank.

    As with SQL's COUNT(column), the null group has a count of 0, so the percentages reflect column completeness.
    """
    counts = distinct_value_counts(df, variables).withColumn(
        "total_count", when(isnull("value"), 0).otherwise(col("n_rows"))
    )
    ranked_df = with_row_number(
        counts, [desc("total_count"), "value"], ["variable"], "rank", totals=["n_rows"]
    )
    percentage = percent("total_count", "n_rows_total").alias("percentage")
    return ranked_df.select(
        "variable", "value", "total_count", percentage, col("rank").cast("int")
    )


def _with_percent_of_total(
    df: DataFrame, amount_col: str, output_col: str
) -> DataFrame:
    df = checkpoint_df(df)
    return df.withColumn(
        output_col, percent(amount_col, df.agg(F.sum(amount_col)).scalar())
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the count `n` of each non-null value and its percentage `pct` of the non-null rows."""
    counts = (
        df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))
    )
    return _with_percent_of_total(counts, "n", "pct")


def amount_shares(df: DataFrame, by: str, amount_col: str) -> DataFrame:
    """Return each `by` group's count `n` (0 for null), `total` of `amount_col` and `pct` of the grand total."""
    group_totals = df.groupBy(by).agg(
        count(by).alias("n"), F.sum(number(amount_col)).alias("total")
    )
    return _with_percent_of_total(group_totals, "total", "pct")


def event_rates(df: DataFrame, variables: Sequence[str], event: Column) -> DataFrame:
    """Compute the row count `n`, `n_events`, event `rate` and descending `rank` per column and non-null value."""
    rates = (
        melt_text(df, variables, [event.alias("event")])
        .filter(col("value").isNotNull())
        .groupBy("variable", "value")
        .agg(count("*").alias("n"), count_if("event").alias("n_events"))
        .withColumn("rate", col("n_events") / col("n"))
    )
    ranked_df = with_row_number(rates, [desc("rate"), "value"], ["variable"], "rank")
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the duplicate count `n`, excluding each key's first occurrence. Nulls count as one key."""
    return df.groupBy(key).count().agg(sum_or_zero(col("count") - 1).alias("n"))
