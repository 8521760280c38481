"""Verify that sliced ranks and running totals match native window functions and split skewed groups across slices."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, nullif, row_number

from holdfast.operators.ordering import (
    SLICE,
    get_latest_per_key,
    sample_keys,
    get_top_k_per_group,
    with_row_number,
    with_lag,
    with_running_totals,
    with_slice_id,
    with_group_totals,
)
from tests.support import assert_rows_equal, get_physical_plan, count_shuffled_rows

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data where a third of the group keys are null. The three sort columns are unique and unsorted."""
    return spark.range(0, NUM_ROWS, 1, 7).selectExpr(
        "if(id % 3 = 0, null, id % 11) AS team",
        "xxhash64(id) AS whole",
        "exp(id * 7919 % 20011 / 100) AS crowded",
        "md5(string(id)) AS text",
        "id % 5 AS amount",
    )


@pytest.mark.parametrize(
    "order_by, descending, by",
    [("whole", False, []), ("crowded", True, ["team"]), ("text", False, ["team"])],
)
def test_running_totals_match_native_window(rows, order_by, descending, by):
    window = Window.partitionBy(*by).orderBy(desc(order_by) if descending else order_by)
    expected = rows.select(
        "*",
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy(*by)),
        lead("amount").over(window),
    )
    sliced_df = with_slice_id(rows, order_by)
    actual = with_running_totals(
        sliced_df, ["amount"], order_by, by, descending=descending, look_ahead=True
    )
    assert_rows_equal(actual.drop(SLICE), expected)


@pytest.mark.parametrize("order_by", ["whole", "crowded"])
def test_skewed_group_is_distributed_across_slices(rows, order_by):
    slice_sizes = (
        with_slice_id(rows, order_by).filter("team IS NULL").groupBy(SLICE).count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 3 / 8


def test_signed_zeros_share_a_slice_and_infinities_map_to_outer_slices(spark):
    df = spark.createDataFrame(
        [(value,) for value in (-math.inf, -0.0, 0.0, math.inf)] * 200, "value double"
    )
    neg_inf_slice, neg_zero_slice, zero_slice, inf_slice = (
        row[SLICE] for row in with_slice_id(df, "value").take(4)
    )
    assert neg_inf_slice < neg_zero_slice == zero_slice <= inf_slice


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_native_window(rows, by):
    order_by = [desc("amount"), "text"]
    window = Window.partitionBy(*by)
    expected = rows.select(
        "*", row_number().over(window.orderBy(*order_by)), F.sum("amount").over(window)
    )
    assert_rows_equal(with_row_number(rows, order_by, by, totals=["amount"]), expected)


@pytest.mark.parametrize("k", [3, 1100])
def test_top_k_matches_native_window_below_and_above_group_limit_threshold(rows, k):
    ranked_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy("team").orderBy("whole"))
    )
    assert_rows_equal(
        get_top_k_per_group(rows, k, ["whole"], ["team"]),
        ranked_df.filter(col("rank") <= k),
    )


def test_latest_per_key_preserves_null_values_and_drops_null_keys(spark):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 3, 3, "nobody"),
        ("b", 1, 1, "only"),
    ]
    df = spark.createDataFrame(versions, "id string, day int, serial int, note string")
    assert_rows_equal(
        get_latest_per_key(df, "id", ["day", "serial"]),
        [("a", 2, 2, None), ("b", 1, 1, "only")],
    )


@pytest.mark.parametrize("partitions", [2, 8, 32])
def test_boundary_sampling_cost_per_task_does_not_grow_with_row_count(
    spark, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    for n_rows in (10**7, 10**8):
        keys = sample_keys(session.range(0, n_rows, 1, 64), col("id"))
        assert len(keys.collect()) == 128 * partitions
        assert count_shuffled_rows(keys) / partitions <= 128 * partitions


@pytest.mark.parametrize("descending", [False, True])
def test_lag_matches_native_window(rows, descending):
    rows = rows.withColumn("amount", nullif("amount", lit(0)))
    window = Window.partitionBy("team").orderBy(
        desc("whole") if descending else "whole"
    )
    actual = with_lag(
        with_slice_id(rows, "whole"),
        "amount",
        "whole",
        ["team"],
        "before",
        descending=descending,
    )
    assert_rows_equal(actual.drop(SLICE), rows.select("*", lag("amount").over(window)))


def test_group_totals_use_skew_join(large_table_session):
    df = large_table_session.range(0, NUM_ROWS, 1, 8).selectExpr(
        "if(id % 3 = 0, null, id) AS team", "id AS amount"
    )
    totals = with_group_totals(df, ["amount"], ["team"])
    assert max(row.amount_total for row in totals.collect()) == sum(
        range(0, NUM_ROWS, 3)
    )
    assert "skew=true" in get_physical_plan(totals)
