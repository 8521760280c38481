"""Customer history (SCD Type 2): every version of each customer record, with its validity period.

Each customer's records are shuffled and sorted once, then compared with window functions. A single account can
produce a third of all updates, so hot keys are handled separately to avoid skew: their versions are computed in
time slices on a hash of each record, and the full records are joined back at the end.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)

from holdfast.functions.customers import changed_at_micros
from holdfast.operators.ordering import (
    get_latest_per_key,
    with_lag,
    with_running_totals,
    with_slice_id,
)
from holdfast.schema import CUSTOMER_COLUMNS, CUSTOMER_TYPES
from holdfast.sources.inputs import read_customers, read_table
from holdfast.sources.scratch import materialize_parquet
from holdfast.sources.workspace import Workspace

HISTORY_TABLE = "silver.customer_history"
MOST_RECORDS_PER_WINDOW = 4000

_MIN_CHANGE_TIME = -(2**63)
_CUSTOMER_KEY = ["customer_id"]


def _change_time() -> Column:
    return coalesce(changed_at_micros(), lit(_MIN_CHANGE_TIME))


def _to_history_records(
    changes_df: DataFrame, version: Column, valid_to: Column
) -> DataFrame:
    return changes_df.select(
        *CUSTOMER_COLUMNS,
        version.cast("int").alias("version"),
        "update_id",
        col("changed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def _build_history_with_windows(
    extract_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    initial_df = extract_df.select(*CUSTOMER_COLUMNS, col("row_no").alias("turn"))
    incremental_df = updates_df.select(
        *CUSTOMER_COLUMNS, "update_id", "changed_at", col("update_id").alias("turn")
    )
    records_df = incremental_df.unionByName(
        initial_df, allowMissingColumns=True
    ).withColumn("moment", _change_time())
    window = Window.partitionBy(*_CUSTOMER_KEY).orderBy("moment", "turn")
    is_superseded = lead("moment").over(window).eqNullSafe(col("moment"))
    deduped_df = records_df.withColumn("is_overruled", is_superseded).filter(
        "NOT is_overruled"
    )
    record = struct(*CUSTOMER_COLUMNS)
    changes_df = deduped_df.withColumn(
        "is_same", lag(record).over(window).eqNullSafe(record)
    ).filter("NOT is_same")
    return _to_history_records(
        changes_df, row_number().over(window), lead("changed_at").over(window)
    )


def _build_history_with_slices(
    extract_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    initial_df = get_latest_per_key(extract_df, "customer_id", ["row_no"]).select(
        *CUSTOMER_COLUMNS
    )
    incremental_df = get_latest_per_key(
        updates_df, "customer_id", ["update_id"], per=["changed_at"]
    )
    # Adding zero normalizes -0.0 to 0.0, so equal amounts get the same hash.
    values = [
        (col(name) + 0.0 if dtype == "double" else col(name))
        for name, dtype in CUSTOMER_TYPES.items()
    ]
    key_columns = {
        "moment": _change_time(),
        "digest": unhex(sha2(to_json(struct(*values)), 256)),
    }
    records_df = materialize_parquet(
        incremental_df.unionByName(initial_df, allowMissingColumns=True).withColumns(
            key_columns
        )
    )

    sliced_df = with_slice_id(
        records_df.select("customer_id", "moment", "changed_at", "digest"), "moment"
    )
    lagged_df = with_lag(sliced_df, "digest", "moment", _CUSTOMER_KEY, "before")
    changes_df = materialize_parquet(
        lagged_df.filter("digest IS DISTINCT FROM before").drop("digest", "before")
    )
    intervals_df = with_lag(
        changes_df, "changed_at", "moment", _CUSTOMER_KEY, "valid_to", descending=True
    )
    numbered_df = with_running_totals(
        materialize_parquet(intervals_df.withColumn("versions", lit(1))),
        ["versions"],
        "moment",
        _CUSTOMER_KEY,
    )
    versions_df = records_df.join(
        numbered_df.drop("changed_at"), ["customer_id", "moment"]
    )
    return _to_history_records(versions_df, col("versions_so_far"), col("valid_to"))


def customer_history(extract_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return one row for each record that differs from the customer's previous record.

    History starts with the customer's last row in the extract, followed by updates in `changed_at` order. On ties,
    only the highest `update_id` is kept. `valid_to` is exclusive, and null where `is_current` is true.
    """
    dfs = [df.filter(isnotnull("customer_id")) for df in (extract_df, updates_df)]
    counts_df = (
        dfs[0]
        .select(*_CUSTOMER_KEY)
        .union(dfs[1].select(*_CUSTOMER_KEY))
        .groupBy(*_CUSTOMER_KEY)
        .count()
    )
    hot_keys_df = materialize_parquet(
        counts_df.filter(col("count") > MOST_RECORDS_PER_WINDOW).drop("count")
    )
    if hot_keys_df.isEmpty():
        return _build_history_with_windows(*dfs)
    unskewed_df = _build_history_with_windows(
        *[df.join(hot_keys_df, _CUSTOMER_KEY, "left_anti") for df in dfs]
    )
    return unskewed_df.union(
        _build_history_with_slices(
            *[df.join(hot_keys_df, _CUSTOMER_KEY, "left_semi") for df in dfs]
        )
    )


def build_customer_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build `silver.customer_history`: every version of each customer record, with its validity period.

    A late-arriving update can fall between any two versions, so the table is fully refreshed.
    """
    history_df = customer_history(
        read_customers(spark, data_dir), read_table(spark, data_dir, "customer_updates")
    )
    return Workspace(spark, output_dir).replace_table(HISTORY_TABLE, history_df)
