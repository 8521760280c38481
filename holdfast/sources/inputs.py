"""Input table readers. Each table is a file or directory named `<name>.parquet` in the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources import files
from holdfast.sources.lines import locate_lines, number_lines


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed customer extract: `row_no` and the 32 customer columns."""
    return read_table(spark, data_dir, "customer_data")


def get_extract_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint identifying this version of the extract, so outputs built from it can be reused."""
    return files.get_fingerprint(spark, table_path(data_dir, "customer_data"))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded score file: `customer_id`, `churn_risk_score`, `risk_tier` and `predicted_churn`."""
    return read_table(spark, data_dir, "customer_scores")


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test set predictions of candidate models: `customer_id`, `model_name`, `churn_flag` and `score`."""
    return read_table(spark, data_dir, "holdout_scores")


def read_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logistic regression models deployed to date, one row per `model_version`."""
    # Merge schemas because the optional `null_category` column may be missing from some files.
    return spark.read.parquet(table_path(data_dir, "saved_models"), mergeSchema=True)


def get_next_model_version(spark: SparkSession, data_dir: str) -> int:
    """Return the version number for the next model appended to `saved_models`."""
    if not files.exists(spark, table_path(data_dir, "saved_models")):
        return 1
    return (
        read_saved_models(spark, data_dir).agg(F.max("model_version")).first()[0] or 0
    ) + 1


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exports as `line_no`, `file_name` and `line`, with a unique, deterministic `row_no`.

    Uses the `customer_csv` table if it exists, and otherwise the `*.csv` files in `data_dir`.
    """
    if files.exists(spark, table_path(data_dir, "customer_csv")):
        return read_table(spark, data_dir, "customer_csv").withColumn(
            "row_no", col("line_no")
        )
    return number_lines(locate_lines(spark.read.text(data_dir, pathGlobFilter="*.csv")))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
