"""The output location of a job: warehouse tables, datasets, CSV exports, models and JSON metadata."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import run_concurrently
from holdfast.sources import files, scratch

log = logging.getLogger(__name__)

_STARTED, _COMPLETE = "started", "complete"
_VALID_NAME_PATTERN = re.compile(r"\w+(/\w+)*", re.ASCII)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Exports write null as an empty field and the empty string as "". Spark only distinguishes them on read if
# `nullValue` is set to something else, so use a sentinel that never appears in an export.
_NULL_SENTINEL = "\uffffnull\uffff"


class BucketSpec(NamedTuple):
    count: int
    column: str


class Workspace:
    """A root directory with a fixed layout. The root defaults to a new path in the session's scratch directory.

        <layer>/<table>    Parquet tables, registered in the catalog as `layer.table`
        datasets/<name>    Parquet results that are not part of the warehouse
        exports/<name>     CSV with a header
        models/<name>      saved models
        notes/<name>       small JSON metadata files shared between jobs

    Each output has a fixed directory that any reader can open, and Spark overwrites it on the next run. The workspace
    tracks write state: it refuses to overwrite directories it did not write, or to read partially written outputs.

    Without an explicit root, tables are registered as `scratch_<layer>.<table>`, so a trial run never
    replaces published tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root or scratch.new_scratch_path(spark))
        self._layer_prefix = "" if root else "scratch_"
        log.info("Workspace: %s", self.root)

    def path(self, area: str, name: str) -> str:
        if not _VALID_NAME_PATTERN.fullmatch(f"{area}/{name}"):
            raise ValueError(f"Not a plain output name: {area}/{name}")
        return f"{self.root}/{area}/{name}"

    def _record(self, area: str, name: str) -> str:
        return self.path(f"_outputs/{area}", name) + ".state"

    def _state(self, area: str, name: str) -> str | None:
        state_path = self._record(area, name)
        return (
            files.read_text(self.spark, state_path)
            if files.exists(self.spark, state_path)
            else None
        )

    def has(self, area: str, name: str) -> bool:
        return self._state(area, name) == _COMPLETE

    def folder(self, area: str, name: str) -> str:
        """Return the directory to read an output from, raising an error if its last write is incomplete."""
        if self._state(area, name) == _STARTED:
            raise FileNotFoundError(
                f"{self.path(area, name)} was not written to the end; run its job again"
            )
        return self.path(area, name)

    def replace(self, area: str, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` to overwrite the output directory and return its path."""
        location = self.path(area, name)
        if self._state(area, name) is None and files.has_content(self.spark, location):
            raise FileExistsError(
                f"{location} was not written by this workspace; refusing to replace it"
            )
        files.write_text(self.spark, self._record(area, name), _STARTED)
        write_fn(location)
        files.write_text(self.spark, self._record(area, name), _COMPLETE)
        return location

    def table_path(self, name: str) -> str:
        return self.folder(*name.split("."))

    def sql_name(self, name: str) -> str:
        """Return the catalog name of a layer or `layer.table` in this workspace."""
        return self._layer_prefix + name

    def ensure_layers(self, *layers: str) -> None:
        for layer in layers:
            statement = (
                f"CREATE SCHEMA IF NOT EXISTS {self.sql_name(layer)} LOCATION :folder"
            )
            self.spark.sql(statement, {"folder": f"{self.root}/{layer}"})

    def table(self, name: str) -> DataFrame:
        """Read `layer.table` from this workspace, whether or not it is registered in the session catalog."""
        return self.spark.read.parquet(self.table_path(name))

    def replace_table(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite `layer.table` and read it back. `df` must not be derived from the table itself."""

        def write_buckets(location: str) -> None:
            # Spark only writes buckets through the catalog. The table is external, so dropping it keeps its files.
            staging_table = f"draft_{uuid.uuid4().hex}"
            df.write.bucketBy(*buckets).saveAsTable(
                staging_table, format="parquet", mode="overwrite", path=location
            )
            self.spark.sql(f"DROP TABLE {staging_table}")

        self._free_name(name)
        self.replace(
            *name.split("."),
            write_buckets if buckets else df.write.mode("overwrite").parquet,
        )
        return self._register(name, df.schema, buckets)

    def attach_table(
        self,
        name: str,
        schema: StructType | None = None,
        buckets: BucketSpec | None = None,
        partition: str | None = None,
    ) -> DataFrame:
        """Register the table's files as an external table, regardless of which process wrote them."""
        schema = schema or self.table(name).schema
        files.make_folder(self.spark, self.table_path(name))
        self._free_name(name)
        return self._register(name, schema, buckets, partition)

    def _register(
        self,
        name: str,
        schema: StructType,
        buckets: BucketSpec | None,
        partition: str | None = None,
    ) -> DataFrame:
        table = self.sql_name(name)
        columns = schema.toNullable().toDDL()
        location = self.path(*name.split("."))
        layout = f"PARTITIONED BY ({partition}) " if partition else ""
        layout += (
            f"CLUSTERED BY ({buckets.column}) INTO {buckets.count} BUCKETS"
            if buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet {layout} LOCATION :folder",
            {"folder": location},
        )
        if partition:
            self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view. The query must reference this workspace's tables by their `sql_name`."""
        self.ensure_layers(name.split(".")[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")
        return self.spark.table(self.sql_name(name))

    def _free_name(self, name: str) -> None:
        """Drop the external table from the catalog if it exists.

        Managed tables are rejected: the workspace does not own them, and dropping one would delete its data.
        """
        self.ensure_layers(name.split(".")[0])
        if self.spark.catalog.tableExists(table := self.sql_name(name)):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} exists and is not an external table; refusing to replace it"
                )
            self.spark.sql(f"DROP TABLE {table}")

    def dataset(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder("datasets", name))

    def replace_dataset(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet dataset and read it back. `df` must not be derived from the dataset itself."""
        location = self.replace("datasets", name, df.write.mode("overwrite").parquet)
        return self.spark.read.schema(df.schema).parquet(location)

    def replace_datasets(
        self, group: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build independent datasets concurrently and write each one to `<group>/<name>`."""

        def write_dataset(name: str) -> DataFrame:
            return self.replace_dataset(f"{group}/{name}", builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(write_dataset, name) for name in builders]
                ),
            )
        )

    def export_csv(self, name: str, df: DataFrame) -> None:
        self.replace(
            "exports", name, df.write.mode("overwrite").options(**_CSV_OPTIONS).csv
        )

    def read_export(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV export losslessly, preserving nulls, empty strings, whitespace and numeric precision."""
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, nullValue=_NULL_SENTINEL
        )
        return reader.csv(self.folder("exports", name), multiLine=True, mode="FAILFAST")

    def save_note(self, name: str, content: dict) -> None:
        files.write_text(
            self.spark,
            self.path("notes", name) + ".json",
            json.dumps(content, indent=2),
        )

    def note(self, name: str) -> dict | None:
        location = self.path("notes", name) + ".json"
        return (
            json.loads(files.read_text(self.spark, location))
            if files.exists(self.spark, location)
            else None
        )
