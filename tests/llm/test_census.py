"""Test that counts are shuffled between blocks and buckets as typed Spark rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from holdfast.llm.census import BLOCK_BYTES, Census


def test_counts_use_typed_rows_and_aggregate_in_one_shuffle(spark):
    census = Census.sized_for(spark.range(2000), lit(BLOCK_BYTES))
    rare_key = 7
    common_key = 2**64 - 1
    other_key = 2**63 + 5
    blocks = {
        0: np.array([rare_key, common_key, common_key, other_key], np.uint64),
        1999: np.array([common_key, other_key], np.uint64),
    }
    partial_counts_df = spark.createDataFrame(
        pa.concat_tables([census.report(*block) for block in blocks.items()])
    )
    assert partial_counts_df.dtypes == [
        ("bucket", "int"),
        ("block", "int"),
        ("tag", "array<int>"),
        ("count", "array<int>"),
    ]

    global_counts_df = census.answers(partial_counts_df)
    assert (
        global_counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    actual = [
        census.counts(
            global_counts_df.filter(col("block") == block_id).toArrow(), keys
        ).tolist()
        for block_id, keys in blocks.items()
    ]
    assert actual == [[1, 3, 3, 2], [3, 2]]
