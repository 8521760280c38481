"""Upsert customer updates into a table with one current row per customer."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from holdfast.operators.ordering import get_latest_per_key
from holdfast.schema import CUSTOMER_COLUMNS, UPDATE_SCHEMA
from holdfast.session import get_shuffle_partitions
from holdfast.sources.inputs import (
    get_extract_fingerprint,
    read_customers,
    read_table,
    create_small_df,
)
from holdfast.sources.workspace import BucketSpec, Workspace

CURRENT_CUSTOMERS_VIEW = "silver.current_customers"

# Ratio of change rows to base rows above which merging on read costs more than rewriting the base table.
COMPACTION_THRESHOLD = 0.25

_METADATA_KEY = "current_customers"
_VERSION_COLUMNS = ("changed_at", "update_id")
_UPDATE_COLUMNS = ("update_id", "changed_at", *CUSTOMER_COLUMNS)


class _StorageLayout(NamedTuple):
    """Blue/green table layout. A rewrite fills the inactive side before switching, so a failure loses no data."""

    side: int
    bucket_count: int
    extract: str

    @property
    def base(self) -> str:
        return f"{CURRENT_CUSTOMERS_VIEW}_base_{self.side}"

    @property
    def changes(self) -> str:
        return f"{CURRENT_CUSTOMERS_VIEW}_changes_{self.side}"

    @property
    def buckets(self) -> BucketSpec:
        return BucketSpec(self.bucket_count, "customer_id")


class CurrentCustomers:
    """The latest record for each customer, published as the view `silver.current_customers`.

    Parquet files are immutable and a batch touches customers throughout the table, so the view uses merge-on-read
    over a base table and a changes table. Both are bucketed by customer: a merge scans existing versions without a
    shuffle, and shuffles and writes only the incoming batch. Each row tracks its source update, which makes merges
    idempotent and independent of batch order.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self._spark = workspace.spark
        self._layout = (
            _StorageLayout(**metadata)
            if (metadata := workspace.note(_METADATA_KEY))
            else None
        )
        if self._layout:
            for table in (self._layout.base, self._layout.changes):
                workspace.attach_table(
                    table, StructType.fromDDL(UPDATE_SCHEMA), self._layout.buckets
                )

    def started_from(self, extract_fingerprint: str) -> bool:
        return self._layout is not None and self._layout.extract == extract_fingerprint

    def start_from(self, extract_df: DataFrame, extract_fingerprint: str) -> None:
        """Reinitialize the table from each customer's last row in the extract."""
        version_columns = {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp_ntz"),
        }
        # With one bucket per shuffle partition, the rows need no further repartitioning.
        latest_df = get_latest_per_key(
            extract_df, "customer_id", ["row_no"]
        ).withColumns(version_columns)
        self._rewrite(
            latest_df, get_shuffle_partitions(self._spark), extract_fingerprint
        )

    def news_in(self, updates_df: DataFrame) -> DataFrame:
        """Return each customer's latest update if it is newer than the stored record."""
        upserts_df = batch_df = get_latest_per_key(
            updates_df, "customer_id", _VERSION_COLUMNS
        )
        ids_df = batch_df.select("customer_id").hint("shuffle_hash")
        is_outdated = (col("customer_id") == col("held_id")) & (
            struct(*_VERSION_COLUMNS) <= col("held_version")
        )
        for table_df in map(self._spark.table, self._tables()):
            existing_df = table_df.filter(isnotnull("update_id")).join(
                ids_df, "customer_id", "left_semi"
            )
            versions_df = existing_df.select(
                col("customer_id").alias("held_id"),
                struct(*_VERSION_COLUMNS).alias("held_version"),
            )
            upserts_df = upserts_df.join(
                versions_df.hint("shuffle_hash"), is_outdated, "left_anti"
            )
        return upserts_df.select(*_UPDATE_COLUMNS)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch: insert new customers and update existing ones if the incoming record is newer."""
        self.news_in(updates_df).write.insertInto(self._tables()[1])

    def compact(self, above: float = COMPACTION_THRESHOLD) -> None:
        """Compact the changes into the base table if the ratio of change rows to base rows exceeds `above`."""
        base_df, changes_df = map(self._spark.table, self._tables())
        if changes_df.count() > above * base_df.count():
            current_df = self._spark.sql(
                self._select_current(", ".join(_UPDATE_COLUMNS))
            ).repartition(*self._layout.buckets)
            self._rewrite(current_df, self._layout.bucket_count, self._layout.extract)

    def read(self) -> DataFrame:
        """Create or replace the view in this session and return it as a DataFrame."""
        columns = f"{', '.join(CUSTOMER_COLUMNS)}, update_id AS last_update_id"
        return self.workspace.replace_view(
            CURRENT_CUSTOMERS_VIEW, self._select_current(columns)
        )

    def _tables(self) -> tuple[str, str]:
        if self._layout is None:
            raise FileNotFoundError(
                f"{self.workspace.root} has no customer table yet; start one from an extract"
            )
        return self.workspace.sql_name(self._layout.base), self.workspace.sql_name(
            self._layout.changes
        )

    def _select_current(self, columns: str) -> str:
        """Build the query for the current records, where changes always take precedence over the base table.

        Window partitions stay small because each merge adds at most one change per customer.
        """
        base, changes = self._tables()
        return f"""
            SELECT {columns} FROM {base} LEFT ANTI JOIN {changes} USING (customer_id)
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) AS place
                FROM {changes}
            ) WHERE place = 1
        """

    def _rewrite(
        self, df: DataFrame, bucket_count: int, extract_fingerprint: str
    ) -> None:
        layout = _StorageLayout(
            1 - self._layout.side if self._layout else 0,
            bucket_count,
            extract_fingerprint,
        )
        self.workspace.replace_table(
            layout.base, df.select(*_UPDATE_COLUMNS), layout.buckets
        )
        self.workspace.replace_table(
            layout.changes,
            create_small_df(self._spark, [], UPDATE_SCHEMA),
            layout.buckets,
        )
        self.workspace.save_note(_METADATA_KEY, layout._asdict())
        self._layout = layout


def iter_update_batches(updates_df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield the updates in up to `num_batches` consecutive `update_id` ranges, which are pushed down to the scan."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    min_id, max_id = updates_df.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // num_batches + 1
        for start in range(min_id, max_id + 1, range_size):
            yield updates_df.filter(
                col("update_id").between(start, min(start + range_size - 1, max_id))
            )


def upsert_customer_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the updates into the current customer table, reinitializing it first if the extract has changed."""
    table = CurrentCustomers(Workspace(spark, output_dir))
    fingerprint = get_extract_fingerprint(spark, data_dir)
    if not table.started_from(fingerprint):
        table.start_from(read_customers(spark, data_dir), fingerprint)
    for batch_df in iter_update_batches(
        read_table(spark, data_dir, "customer_updates"), batches
    ):
        table.merge(batch_df)
    table.compact()
    return table.read()
