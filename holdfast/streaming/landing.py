"""Incremental ingestion of customer CSV exports into the bronze layer."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.operators import landing
from holdfast.schema import LINE_SCHEMA
from holdfast.sources import files
from holdfast.sources.inputs import create_small_df, table_path
from holdfast.sources.lines import locate_lines, number_lines
from holdfast.sources.workspace import Workspace
from holdfast.streaming import runner

ARRIVALS_TABLE = "bronze.customer_arrivals"
REJECTED_TABLE = "bronze.customer_arrivals_rejected"
LEDGER_TABLE = "bronze.customer_arrivals_ledger"

_TRANSFORMS_BY_TABLE = {
    ARRIVALS_TABLE: landing.loaded_records,
    REJECTED_TABLE: landing.rejected_lines,
    LEDGER_TABLE: landing.line_counts,
}


def _read_lines_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the `customer_csv` table if it exists, otherwise the raw `*.csv` files, which have no line numbers yet."""
    if files.exists(spark, table_path(data_dir, "customer_csv")):
        lines_df = runner.read_table_stream(
            spark, data_dir, "customer_csv", LINE_SCHEMA, files_per_batch
        )
        return lines_df.withColumn("row_no", col("line_no"))
    return locate_lines(
        runner.create_stream_reader(spark, files_per_batch).text(
            data_dir, pathGlobFilter="*.csv"
        )
    )


def stream_customer_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Append new records to bronze, quarantine rejected lines, and return line counts per file for reconciliation.

    Each micro-batch writes its own partition in all three tables, so a retry only writes the missing partitions.
    """
    workspace = Workspace(spark, output_dir)

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        validated_df = landing.judge_lines(
            lines_df if "line_no" in lines_df.columns else number_lines(lines_df)
        )
        validated_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, transform in _TRANSFORMS_BY_TABLE.items():
                files.write_once(
                    spark,
                    f"{workspace.table_path(table)}/batch={batch_id}",
                    transform(validated_df).write.parquet,
                )
        finally:
            validated_df.unpersist()

    runner.run_foreach_batch(
        workspace,
        ARRIVALS_TABLE,
        _read_lines_stream(spark, data_dir, files_per_batch),
        write_batch,
    )
    empty_df = landing.judge_lines(
        create_small_df(spark, [], f"{LINE_SCHEMA}, row_no bigint")
    )
    for table, transform in _TRANSFORMS_BY_TABLE.items():
        workspace.attach_table(
            table,
            transform(empty_df).withColumn("batch", lit(0)).schema,
            partition="batch",
        )
    ledger_df = spark.table(workspace.sql_name(LEDGER_TABLE)).drop("batch")
    return ledger_df.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in ledger_df.columns[1:]]
    )
