"""Ranking and running totals that avoid processing an entire group in a single task.

An ordered window over a whole table, or over a skewed group that holds a third of it, runs on a single core. These
operators range-partition the rows into slices of similar size, so a large group spans many slices. Each slice is
processed independently and then offset by the totals of the preceding slices, which requires only one aggregate row
per slice. Slice boundaries come from a sample; they affect load balancing but never the results.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import NumericType

from holdfast.functions.nulls import named
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import checkpoint_df, materialize_parquet

SLICE = "_slice"

_GROUP = "_group"
_INDEX = "_index"
_IS_HEAD = "_is_head"
_SLICES_PER_TASK = 8
_KEYS_PER_SLICE = 16
_SAMPLE_FRACTION = 0.01


def group_key(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct. Null struct fields compare equal, making it a null-safe join key."""
    return struct(*map(named, by)) if by else lit(0)


def sample_keys(df: DataFrame, value: Column) -> DataFrame:
    """Sample a bounded number of keys per slice by assigning rows to random buckets and picking one from each."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = floor(
        rand(1 << 32) * (num_partitions * _SLICES_PER_TASK * _KEYS_PER_SLICE)
    )
    sampled = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .select(value, bucket, rand(2 << 32))
        .toDF("key", "seat", "lot")
    )
    return (
        sampled.coalesce(num_partitions)
        .groupBy("seat")
        .agg(min_by("key", "lot").alias("key"))
        .select("key")
    )


def _compute_slice_boundaries(df: DataFrame, value: Column) -> list[float]:
    keys = sample_keys(df, value).toArrow()["key"].to_numpy()
    keys = np.sort(keys[np.isfinite(keys)])
    num_slices = get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK
    boundaries = (
        keys[np.arange(1, num_slices) * len(keys) // num_slices].tolist()
        if len(keys)
        else []
    )
    return sorted({-math.inf, 0.0, *boundaries, math.inf})


def with_slice_id(df: DataFrame, column: str) -> DataFrame:
    """Add a `SLICE` ID that is non-decreasing in `column`. Equal values get the same ID."""
    if not isinstance(df.schema[column].dataType, NumericType):
        # Spark may sample different range bounds on each evaluation, so checkpoint to keep the slice IDs stable.
        return checkpoint_df(
            df.orderBy(named(column)).withColumn(SLICE, spark_partition_id())
        )
    # Adding zero normalizes -0.0 to 0.0.
    value = named(column).cast("double") + 0.0
    bucketizer = Bucketizer(
        splits=_compute_slice_boundaries(df, value),
        inputCol="_value",
        outputCol=SLICE,
        handleInvalid="keep",
    )
    return bucketizer.transform(df.withColumn("_value", value)).select(
        *map(named, df.columns), col(SLICE).cast("int")
    )


def with_running_totals(
    sliced_df: DataFrame,
    value_cols: Sequence[str],
    order_by: str,
    by: Sequence[str] = (),
    *,
    descending: bool = False,
    look_ahead: bool = False,
) -> DataFrame:
    """Add the inclusive running total `x_so_far` and the group total `x_total` for each non-null value column `x`.

    The input must already be sliced by `order_by`, whose values must be unique within a group. `look_ahead` also adds
    `x_next`, the value in the group's next row (null for the last row).

    Cross-slice aggregates are unioned in as a header row at the start of each slice, which avoids a join.
    """
    group_cols = [named(name) for name in by]
    direction, first_by = (desc, max_by) if descending else (asc, min_by)
    # The last key is always 0. It suppresses Spark's unpartitioned-window warning, harmless with one row per slice.
    across_slices = Window.partitionBy(*group_cols, least(SLICE, lit(0))).orderBy(
        direction(SLICE)
    )
    within_slice = Window.partitionBy(*group_cols, SLICE).orderBy(
        desc_nulls_last(_IS_HEAD), direction(named(order_by))
    )
    start = Window.unboundedPreceding
    current = Window.currentRow
    end = Window.unboundedFollowing

    slice_aggs = []
    header_cols = [lit(True).alias(_IS_HEAD)]
    output_cols = []
    for x in value_cols:
        slice_aggs.append(F.sum(x).alias(x))
        header_cols.append(F.sum(x).over(across_slices.rowsBetween(start, -1)).alias(x))
        header_cols.append(
            F.sum(x).over(across_slices.rowsBetween(start, end)).alias(f"{x}_total")
        )
        output_cols.append(
            F.sum(x).over(within_slice.rowsBetween(start, current)).alias(f"{x}_so_far")
        )
        output_cols.append(
            F.max(f"{x}_total")
            .over(within_slice.rowsBetween(start, current))
            .alias(f"{x}_total")
        )
        if look_ahead:
            slice_aggs.append(first_by(x, named(order_by)).alias(f"{x}_first"))
            header_cols.append(
                lead(f"{x}_first").over(across_slices).alias(f"{x}_next")
            )
            next_slice_first = F.max(f"{x}_next").over(
                within_slice.rowsBetween(start, current)
            )
            output_cols.append(
                coalesce(lead(x).over(within_slice), next_slice_first).alias(
                    f"{x}_next"
                )
            )

    header_rows = (
        sliced_df.groupBy(*group_cols, SLICE)
        .agg(*slice_aggs)
        .select(*group_cols, SLICE, *header_cols)
    )
    combined = sliced_df.unionByName(header_rows, allowMissingColumns=True).select(
        *map(named, sliced_df.columns), _IS_HEAD, *output_cols
    )
    return combined.filter(isnull(_IS_HEAD)).drop(_IS_HEAD)


def with_lag(
    sliced_df: DataFrame,
    column: str,
    order_by: str,
    by: Sequence[str],
    output_col: str,
    *,
    descending: bool = False,
) -> DataFrame:
    """Add `output_col` with the value of `column` in the group's previous row (null for the first row).

    Has the same input requirements as `with_running_totals`, and also uses header rows to pass values across slices.
    """
    group_cols = [named(key) for key in by]
    direction, last_by = (desc, min_by) if descending else (asc, max_by)
    across_slices = Window.partitionBy(*group_cols).orderBy(direction(SLICE))
    within_slice = Window.partitionBy(*group_cols, SLICE).orderBy(
        desc_nulls_last(_IS_HEAD), direction(named(order_by))
    )
    last_values = sliced_df.groupBy(*group_cols, SLICE).agg(
        last_by(column, named(order_by)).alias(column)
    )
    header_rows = last_values.select(
        *group_cols,
        SLICE,
        lag(column).over(across_slices).alias(column),
        lit(True).alias(_IS_HEAD),
    )
    combined = sliced_df.unionByName(header_rows, allowMissingColumns=True).withColumn(
        output_col, lag(column).over(within_slice)
    )
    return combined.filter(isnull(_IS_HEAD)).drop(_IS_HEAD)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    output_col: str = "position",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, and the group total `x_total` for each column `x` in `totals`.

    `order_by` can be any ordering without ties. The slices are the range partitions of Spark's sort, within which
    rows already have consecutive IDs.
    """
    sorted_df = df.orderBy(*map(named, by), *order_by).withColumn(
        _INDEX, monotonically_increasing_id()
    )
    sliced_df = checkpoint_df(
        sorted_df.withColumns({SLICE: spark_partition_id(), _GROUP: group_key(by)})
    )
    slice_stats = sliced_df.groupBy(_GROUP, SLICE).agg(
        count("*").alias("_rows"),
        F.max(_INDEX).alias("_last"),
        *[F.sum(x).alias(x) for x in totals],
    )
    group_window = Window.partitionBy(_GROUP)
    offset = (F.sum("_rows").over(group_window.orderBy(SLICE)) - col("_last")).alias(
        "_shift"
    )
    offsets = slice_stats.select(
        _GROUP,
        SLICE,
        offset,
        *[F.sum(x).over(group_window).alias(f"{x}_total") for x in totals],
    )
    if not by:
        # Safe to broadcast: without groups there is at most one row per shuffle partition.
        offsets = broadcast(offsets)
    row_number = (col(_INDEX) + col("_shift")).alias(output_col)
    return sliced_df.join(offsets, [_GROUP, SLICE]).select(
        *map(named, df.columns), row_number, *[f"{x}_total" for x in totals]
    )


def with_group_totals(
    df: DataFrame, value_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add the group total `x_total` for each value column `x`. `df` is checkpointed because it is read twice."""
    keyed_df = checkpoint_df(df.withColumn(_GROUP, group_key(by)))
    totals = keyed_df.groupBy(_GROUP).agg(
        *[F.sum(x).alias(f"{x}_total") for x in value_cols]
    )
    # AQE splits a skewed join partition only if the other side is not aggregated by the same key in the same stage.
    return keyed_df.join(materialize_parquet(totals), _GROUP).drop(_GROUP)


def get_latest_per_key(
    df: DataFrame, key: str, version_cols: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest version for each non-null key, or for each combination of key and `per`.

    Uses an aggregate instead of a window so that partial aggregation reduces skewed keys before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (key, *per, *version_cols)]
    latest = (
        df.filter(isnotnull(key))
        .groupBy(key, *per)
        .agg(F.max(struct(*version_cols, *other_cols)).alias("_newest"))
    )
    return latest.select(key, *per, "_newest.*").select(*df.columns)


def get_top_k_per_group(
    df: DataFrame, k: int, order_by: Sequence[str | Column], by: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows of each group with a `rank` column."""
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_number(df, order_by, by, "rank")
    else:
        # Up to this threshold, Spark's window group limit keeps only each task's top k per group before the shuffle.
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("int"))
