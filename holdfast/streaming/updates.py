"""Streaming jobs that process customer updates.

Records arrive weeks late and may be redelivered at any time. A watermark would drop late records and evict the state
needed to detect duplicates, so none is set: the state keeps a small entry for every update or customer.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    to_date,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from holdfast.functions.customers import (
    changed_at_micros,
    has_churned,
    has_joined,
    has_negative_charge,
    has_stayed,
)
from holdfast.learning.scorecard import load_latest_scorecard
from holdfast.operators.layers import to_gold, to_silver
from holdfast.operators.scoring import score_new_customers
from holdfast.plans.quality.suites import customer_value_checks
from holdfast.schema import UPDATE_SCHEMA
from holdfast.sources.inputs import read_saved_models
from holdfast.sources.workspace import Workspace
from holdfast.streaming.runner import (
    FILES_PER_BATCH,
    append_to_table,
    overwrite_table_each_batch,
    maintain_running_totals,
    read_table_stream,
)

CHANGES_TABLE = "gold.gold_customer_changes"
SCORES_TABLE = "ml.ml_arrival_scores"
DAILY_QUALITY_TABLE = "silver.daily_update_quality"
CURRENT_CHURN_TABLE = "gold.gold_current_churn"
NUM_STATE_GROUPS = 8192


def _read_updates_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return read_table_stream(
        spark, data_dir, "customer_updates", UPDATE_SCHEMA, files_per_batch
    )


def _deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate the stream by `update_id`.

    Spark shuffles all duplicates of a key to one task, so each Arrow batch is deduplicated first to limit skew.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    return updates_df.where(
        is_first_in_batch.asNondeterministic()("update_id")
    ).dropDuplicates(["update_id"])


def stream_gold_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate updates, apply the silver and gold transformations, and append to the gold change table."""
    changes_df = to_gold(
        to_silver(
            _deduplicate_updates(_read_updates_stream(spark, data_dir, files_per_batch))
        )
    )
    return append_to_table(Workspace(spark, output_dir), CHANGES_TABLE, changes_df)


def stream_score_joined(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score updates for new customers with the deployed model and append one score per update."""
    scorecard = load_latest_scorecard(read_saved_models(spark, data_dir))
    scores_df = score_new_customers(
        _read_updates_stream(spark, data_dir, files_per_batch), scorecard, "update_id"
    )
    return append_to_table(
        Workspace(spark, output_dir), SCORES_TABLE, _deduplicate_updates(scores_df)
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain counts of updates and failed data quality checks by `changed_at` date."""
    status_check, category_check = customer_value_checks()
    failure_conditions = {
        "n_null_id": isnull("customer_id"),
        "n_bad_status": status_check.broken,
        "n_bad_category": category_check.broken,
        "n_negative_charge": has_negative_charge(),
    }
    flags_df = _read_updates_stream(spark, data_dir, files_per_batch).select(
        "update_id",
        to_date("changed_at").alias("day"),
        *[condition.alias(name) for name, condition in failure_conditions.items()],
    )
    daily_counts_df = (
        _deduplicate_updates(flags_df)
        .groupBy("day")
        .agg(
            count("*").alias("n_updates"),
            *[count_if(name).alias(name) for name in failure_conditions],
        )
    )
    return overwrite_table_each_batch(
        Workspace(spark, output_dir), DAILY_QUALITY_TABLE, daily_counts_df
    )


def compute_customer_deltas(
    updates_df: DataFrame, state_groups: int = NUM_STATE_GROUPS
) -> DataFrame:
    """Emit deltas when a customer's contract or status changes: `step` is -1 for the old values and 1 for the new.

    The Python call overhead per key far exceeds the cost of comparing records, so customers are hash-bucketed by ID
    into shared state keys. `state_groups` must not change when resuming from a checkpoint.
    """
    output_schema = StructType.fromDDL(
        "contract string, customer_status string, step long"
    )

    def keep_latest_per_customer(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(["moment", "update_id"]).drop_duplicates(
                "customer_id", keep="last"
            )

    def update_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            {record[0]: record for record in zip(*state.get)} if state.exists else {}
        )
        latest = dict(previous)
        for record in (
            tuple(row[1:])
            for batch in batches
            for row in batch.to_numpy(object).tolist()
        ):
            if record[0] not in latest or record[1:3] > latest[record[0]][1:3]:
                latest[record[0]] = record
        state.update(tuple(map(list, zip(*latest.values()))))
        changed_ids = [
            customer_id
            for customer_id, record in latest.items()
            if previous.get(customer_id, ())[3:] != record[3:]
        ]
        deltas = [(*latest[customer_id][3:], 1) for customer_id in changed_ids]
        deltas += [
            (*previous[customer_id][3:], -1)
            for customer_id in changed_ids
            if customer_id in previous
        ]
        if deltas:
            yield pd.DataFrame(
                np.array(deltas, object), columns=output_schema.names, dtype=object
            )

    records_df = updates_df.where(isnotnull("customer_id")).select(
        "customer_id",
        changed_at_micros().alias("moment"),
        "update_id",
        "contract",
        "customer_status",
    )
    # Drop superseded records within each Arrow batch before the shuffle to limit skew from hot customer IDs.
    prefiltered_df = records_df.mapInPandas(keep_latest_per_customer, records_df.schema)
    groups = prefiltered_df.select(
        pmod(xxhash64("customer_id"), state_groups).alias("group"), "*"
    ).groupBy("group")
    state_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in records_df.dtypes
    )
    return groups.applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _compute_churn_metrics(totals: DataFrame) -> DataFrame:
    churn_rate = try_divide("n_churned", col("n_stayed") + col("n_churned"))
    return totals.where("n_customers > 0").withColumn("churn_rate", churn_rate)


def stream_current_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_groups: int = NUM_STATE_GROUPS,
) -> DataFrame:
    """Maintain churn metrics per contract, counting each customer once based on their latest record.

    A micro-batch only updates the state groups that contain its customers. Each changed customer decrements their old
    count and increments the new one.
    """
    count_conditions = {
        "n_customers": lit(True),
        "n_joined": has_joined(),
        "n_stayed": has_stayed(),
        "n_churned": has_churned(),
    }
    deltas_df = compute_customer_deltas(
        _read_updates_stream(spark, data_dir, files_per_batch), state_groups
    ).select(
        "contract",
        *[
            when(condition, col("step")).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    return maintain_running_totals(
        Workspace(spark, output_dir),
        CURRENT_CHURN_TABLE,
        deltas_df,
        "contract",
        _compute_churn_metrics,
    )
