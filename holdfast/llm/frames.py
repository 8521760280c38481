"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    struct,
    to_json,
)

from holdfast.functions.nulls import named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 16 << 20


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def utf8(text: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(named(text).cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan a materialised table and add a broadcast hint if its uncompressed size is at most `BROADCAST_BYTES`."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df


def lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of `lookup_df`, which must have one row per key, using a null-safe left join.

    Spark reshuffles both sides of a null-safe join, even a side that was just grouped by the join key. That plan
    shape lets adaptive query execution split a skewed key across many tasks.
    """
    struct_col = unique_column_name(rows, "found")
    struct_df = lookup_df.select(struct("*").alias(struct_col))
    joined_df = rows.join(
        struct_df,
        [named(key).eqNullSafe(col(struct_col)[key]) for key in join_keys],
        "left",
    )
    return joined_df.withColumns(
        {
            name: col(struct_col)[name]
            for name in lookup_df.columns
            if name not in join_keys
        }
    ).drop(struct_col)


def with_aggregates(
    rows: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never collects a whole group in one task."""
    return lookup(rows, rows.groupBy(*map(named, by)).agg(*aggregates), by)


def elementwise(
    aggregate: Callable[[Column], Column], column: str, length: int
) -> Column:
    """Aggregate an array column element-wise across rows, returning an array."""
    return array(*[aggregate(col(column)[index]) for index in range(length)])
