"""Verify that streaming results are unaffected by input order, batching, replays and restarts."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from holdfast.jobs import discover_jobs, get_reference_sql
from holdfast.schema import UPDATE_SCHEMA
from holdfast.streaming import landing, runner
from holdfast.streaming.updates import (
    compute_customer_deltas,
    stream_current_churn,
    stream_gold_customers,
)
from tests.support import assert_matches_sql, read_arrow, write_csv_files

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = output_dir.glob("checkpoints/*/*/commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def test_streams_csv_files_into_bronze(spark, spoiled_tables, workspace, tmp_path):
    input_dir = write_csv_files(spoiled_tables, tmp_path / "in")
    ingestion_log = landing.stream_customer_files(
        spark, input_dir, output_dir=workspace.root, files_per_batch=20
    )
    assert_matches_sql(
        ingestion_log, get_reference_sql(landing.stream_customer_files), spoiled_tables
    )
    n_loaded, n_rejected = ingestion_log.groupBy().sum("n_loaded", "n_rejected").first()
    assert (
        spark.table(landing.ARRIVALS_TABLE).count(),
        spark.table(landing.REJECTED_TABLE).count(),
    ) == (n_loaded, n_rejected)
    for row in spark.table(landing.REJECTED_TABLE).collect():
        assert (
            Path(input_dir, row.file_name)
            .read_text(encoding="utf-8")
            .split("\n")[row.line_no - 1]
            == row.line
        )


def test_large_update_ids_keep_precision_when_mixed_with_nulls(
    spark, tiny_tables, workspace, tmp_path
):
    update_ids = [2**60, 2**60 + 1, None, 2**60, None]
    updates = read_arrow(tiny_tables, "customer_updates").take([0] * len(update_ids))
    updates = updates.set_column(
        updates.column_names.index("update_id"), "update_id", [update_ids]
    )
    pq.write_table(updates, tmp_path / "customer_updates.parquet")
    changes = stream_gold_customers(spark, str(tmp_path), output_dir=workspace.root)
    assert [row.update_id for row in changes.orderBy("update_id").collect()] == [
        None,
        2**60,
        2**60 + 1,
    ]


def test_single_customer_update_emits_two_deltas_regardless_of_state_size(
    spark, tiny_tables, workspace, tmp_path
):
    source_path = tmp_path / "customer_updates.parquet"
    batches = []
    updates = spark.read.parquet(f"{tiny_tables}/customer_updates.parquet").filter(
        "customer_id IS NOT NULL"
    )
    overrides = {
        "changed_at": expr("changed_at + INTERVAL 1 YEAR"),
        "contract": lit("Ten Year"),
    }
    for input_df in (updates, updates.limit(1).withColumns(overrides), updates):
        input_df.write.parquet(str(source_path), mode="append")
        deltas = compute_customer_deltas(
            runner.read_table_stream(
                spark, str(tmp_path), "customer_updates", UPDATE_SCHEMA, 10
            )
        )
        runner.run_foreach_batch(
            workspace,
            "gold.moves",
            deltas,
            lambda batch_df, _: batches.append(batch_df.collect()),
        )
    initial_batch, update_batch, replay_batch = batches
    assert len(initial_batch) == updates.select("customer_id").distinct().count()
    assert sorted((row.step, row.contract == "Ten Year") for row in update_batch) == [
        (-1, False),
        (1, True),
    ]
    assert replay_batch == []


def test_customers_sharing_state_keys_are_tracked_independently(
    spark, workspace, tmp_path
):
    # Customer records are synthetic.
    def process_updates(n_customers: int, day: int, contract: str) -> dict:
        id_columns = {
            "update_id": col("id") + day * 100_000,
            "customer_id": col("id").cast("string"),
        }
        constant_columns = {
            "changed_at": lit(str(datetime(2024, 1, day))).cast("timestamp_ntz"),
            "contract": lit(contract),
        }
        updates = spark.range(n_customers, numPartitions=1).withColumns(
            id_columns | constant_columns
        )
        updates.write.parquet(str(tmp_path / "customer_updates.parquet"), mode="append")
        churn_metrics = stream_current_churn(
            spark, str(tmp_path), output_dir=workspace.root
        )
        return dict(churn_metrics.select("contract", "n_customers").collect())

    assert process_updates(20_000, 2, "One Year") == {"One Year": 20_000}
    assert (
        process_updates(100, 3, "Two Year")
        == process_updates(200, 1, "Outdated")
        == {"One Year": 19_900, "Two Year": 100}
    )
    (checkpoint_dir,) = (tmp_path / "workspace").glob("checkpoints/*/*")
    assert spark.read.format("statestore").load(str(checkpoint_dir)).count() < 10_000
