"""Streaming sources and exactly-once sinks for workspace tables."""

import atexit
from collections.abc import Callable
from contextlib import suppress
from functools import cache

from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from holdfast.sources.inputs import table_path
from holdfast.sources.workspace import Workspace

FILES_PER_BATCH = 1000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream. The braces make the path a glob, which Spark needs to stream a single file."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


@cache
def _close_state_stores_at_exit(gateway: JavaGateway) -> None:
    """Register an exit hook that closes the state stores.

    Spark leaves them open when a session stops, and RocksDB background threads can then crash the JVM on shutdown.
    """

    @atexit.register
    def close_state_stores() -> None:
        with suppress(Py4JError, ConnectionError):
            gateway.jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()


def _run_available_now(
    workspace: Workspace, table: str, writer: DataStreamWriter
) -> None:
    """Run the query from its last checkpoint until all available files are processed.

    State grows by one entry per update or customer, so it is stored off-heap in RocksDB unless the session already
    configures a state store provider.
    """
    _close_state_stores_at_exit(workspace.spark.sparkContext._gateway)
    conf = workspace.spark.conf
    is_provider_configured = conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    if not is_provider_configured:
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        checkpoint_path = workspace.path("checkpoints", table.replace(".", "/"))
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if not is_provider_configured:
            conf.unset(_STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    workspace: Workspace, table: str, stream_df: DataFrame
) -> DataFrame:
    """Append the stream to a table and return the table. The sink's metadata log hides uncommitted files."""
    _run_available_now(
        workspace,
        table,
        stream_df.writeStream.format("parquet").option(
            "path", workspace.table_path(table)
        ),
    )
    return workspace.attach_table(table, stream_df.schema)


def run_foreach_batch(
    workspace: Workspace,
    table: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `write_batch` with each micro-batch and its ID. The callback must be idempotent for a given batch ID."""
    _run_available_now(
        workspace, table, stream_df.writeStream.foreachBatch(write_batch)
    )


def overwrite_table_each_batch(
    workspace: Workspace, table: str, aggregate_df: DataFrame
) -> DataFrame:
    """Overwrite a table with a small streaming aggregate after each micro-batch, then return the table."""

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        workspace.replace_table(table, batch_df)

    _run_available_now(
        workspace,
        table,
        aggregate_df.writeStream.outputMode("complete").foreachBatch(overwrite_table),
    )
    return workspace.attach_table(table, aggregate_df.schema)


def maintain_running_totals(
    workspace: Workspace,
    table: str,
    deltas_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Maintain running sums of all non-key columns by `key`, and write them to a table after applying `transform`.

    Each micro-batch adds its deltas to the previous batch's snapshot without modifying it, so retries are idempotent.
    """

    def get_snapshot_name(batch_id: int) -> str:
        return f"stream_totals/{table.replace('.', '/')}_{batch_id % 2}"

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            previous_totals_df = batch_df.sparkSession.read.parquet(
                workspace.folder("datasets", get_snapshot_name(batch_id - 1))
            )
            batch_df = batch_df.unionByName(previous_totals_df)
        totals_df = batch_df.groupBy(key).agg(
            *[F.sum(name).alias(name) for name in batch_df.drop(key).columns]
        )
        workspace.replace_table(
            table,
            transform(
                workspace.replace_dataset(get_snapshot_name(batch_id), totals_df)
            ),
        )

    run_foreach_batch(workspace, table, deltas_df, update_totals)
    return workspace.attach_table(table, transform(deltas_df).schema)
