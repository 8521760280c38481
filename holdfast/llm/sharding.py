"""Reshard a table to a new shard count or new shard sizes with minimal data movement.

A manifest maps each shard to a list of Parquet files. A minimum-cost flow determines how many bytes each old shard
transfers to each new one. Each transfer is a contiguous row range from the tail of the old shard, so only the trailing
files are rewritten and the rest stay in place. Text is never shuffled, and existing files are never modified or deleted.
"""

import json
import re
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    shiftleft,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from holdfast.functions.nulls import named
from holdfast.llm.flow import Transfer, plan_min_cost_transfers
from holdfast.llm.frames import broadcast_if_small, unique_column_name
from holdfast.operators.ordering import with_running_totals, with_slice_id
from holdfast.sources import files, scratch
from holdfast.sources.inputs import create_small_df

TEXT_SIZE = "coalesce(octet_length(text), 0) + 1"
MANIFEST = "manifest.json"

_ROW_BITS = 36


class ShardFile(NamedTuple):
    shard: int
    uri: str
    n_rows: int
    n_bytes: int


def _with_file_positions(scan_df: DataFrame, size_expr: str) -> DataFrame:
    """Return each scanned `row` with its `size`, source file `uri` and row index within that file (`place`)."""
    metadata = scan_df.metadataColumn("_metadata")
    columns = (
        struct(*map(named, scan_df.columns)),
        expr(size_expr).cast("long"),
        metadata.file_path,
        metadata.row_index,
    )
    return scan_df.select(*columns).toDF("row", "size", "uri", "place")


def _measure_files(scan_df: DataFrame, size_expr: str) -> list[tuple[str, int, int]]:
    """Collect (URI, row count, bytes) per non-empty file. The result is no larger than Spark's own file listing."""
    return sorted(
        map(
            tuple,
            _with_file_positions(scan_df, size_expr)
            .groupBy("uri")
            .agg(count("*"), F.sum("size"))
            .collect(),
        )
    )


def _build_file_routes(
    source_files: Iterable[ShardFile], transfers: Iterable[Transfer]
) -> dict[ShardFile, list[tuple[int, int]]]:
    """Map each file with outgoing data to its (end byte offset, target shard) ranges. Retained bytes come first."""
    pending_by_shard: dict[int, deque[Transfer]] = defaultdict(deque)
    for transfer in sorted(transfers, key=lambda t: t.old_shard != t.new_shard):
        pending_by_shard[transfer.old_shard].append(transfer)
    routes = {}
    for file in source_files:
        route = []
        assigned_bytes = 0
        queue = pending_by_shard[file.shard]
        while assigned_bytes < file.n_bytes:
            transfer = queue.popleft()
            assigned_bytes += transfer.n_bytes
            route.append((min(assigned_bytes, file.n_bytes), transfer.new_shard))
            if assigned_bytes > file.n_bytes:
                queue.appendleft(
                    transfer._replace(n_bytes=assigned_bytes - file.n_bytes)
                )
        if route != [(file.n_bytes, file.shard)]:
            routes[file] = route
    return routes


def _shard_at(position: Column) -> Column:
    return F.filter("route", lambda segment: segment.end >= position)[0].shard


@dataclass(frozen=True)
class ShardedTable:
    """A table of Parquet files ordered by shard. `size` is a SQL expression for row size in bytes and must be >= 1.

    The default size is the UTF-8 byte length of the text plus 1, so null and empty texts also count. Rows are
    identified by file position, so nulls and duplicates in any column are preserved. An empty table has no files.
    """

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]
    size: str = TEXT_SIZE

    @classmethod
    def adopt(
        cls,
        spark: SparkSession,
        location: str,
        num_shards: int,
        size_expr: str = TEXT_SIZE,
    ) -> "ShardedTable":
        """Assign an unpartitioned Parquet table's files round-robin to at most `num_shards` shards, moving no data."""
        scan_df = spark.read.parquet(location, recursiveFileLookup=True)
        if scan_df.columns != spark.read.parquet(location).columns:
            raise ValueError(
                f"{location} keeps columns in its folder names, which moved rows would lose"
            )
        shard_files = [
            ShardFile(index % num_shards, *stats)
            for index, stats in enumerate(_measure_files(scan_df, size_expr))
        ]
        return cls(spark, scan_df.schema, tuple(sorted(shard_files)), size_expr)

    @classmethod
    def load(cls, spark: SparkSession, manifest_dir: str) -> "ShardedTable":
        manifest = json.loads(files.read_text(spark, f"{manifest_dir}/{MANIFEST}"))
        shard_files = tuple(ShardFile(**entry) for entry in manifest["files"])
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            shard_files,
            manifest["size"],
        )

    def shard_sizes(self) -> Counter[int]:
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes

    def equal_capacities(self, num_shards: int) -> list[int]:
        base_size, remainder = divmod(self.shard_sizes().total(), num_shards)
        return [base_size + (shard < remainder) for shard in range(num_shards)]

    def _read(self, shard_files: Iterable[ShardFile]) -> DataFrame:
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri))
            for file in shard_files
        ]
        return _with_file_positions(
            self.spark.read.schema(self.schema).parquet(*paths), self.size
        )

    def rows(self) -> DataFrame:
        """Return all rows, adding or overwriting `shard` and `slot` (a gapless, zero-based index within the shard)."""
        row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.n_rows
        file_offsets = broadcast_if_small(
            create_small_df(
                self.spark, file_offsets, "uri string, shard int, first_slot long"
            )
        )
        data_cols = [
            col("row")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        ]
        slot = (col("first_slot") + col("place")).alias("slot")
        return (
            self._read(self.files)
            .join(file_offsets, "uri")
            .select(*data_cols, "shard", slot)
        )

    def _row_routes(
        self, routes: Mapping[ShardFile, list[tuple[int, int]]]
    ) -> DataFrame:
        """Convert byte-range routes to row-range routes, assigning each row to the shard containing its midpoint."""
        route_records = [
            (file.uri, index, route)
            for index, (file, route) in enumerate(routes.items())
        ]
        schema = "uri string, file long, route array<struct<end: long, shard: int>>"
        routes_df = broadcast_if_small(
            create_small_df(self.spark, route_records, schema)
        )
        sort_key = (shiftleft("file", _ROW_BITS) + col("place")).alias("order")
        sizes_df = scratch.materialize_parquet(
            self._read(routes)
            .join(routes_df, "uri")
            .select("file", "place", "size", sort_key)
        )
        cumulative_df = with_running_totals(
            with_slice_id(sizes_df, "order"), ["size"], "order", ["file"]
        ).join(routes_df, "file")
        shard = _shard_at(col("size_so_far") - col("size") / 2).alias("shard")
        ranges_df = cumulative_df.groupBy("uri", shard).agg(F.max("place").alias("end"))
        route = sort_array(collect_list(struct("end", "shard"))).alias("route")
        return scratch.materialize_parquet(ranges_df.groupBy("uri").agg(route))

    def _rewrite(
        self, routes: Mapping[ShardFile, list[tuple[int, int]]], output_dir: str
    ) -> list[ShardFile]:
        routed_df = self._read(routes).join(
            broadcast_if_small(self._row_routes(routes)), "uri"
        )
        shard_col = unique_column_name(routed_df.select("row.*"), "shard")
        routed_df.select(
            "row.*", _shard_at(col("place")).alias(shard_col)
        ).write.partitionBy(shard_col).parquet(output_dir)
        file_stats = _measure_files(
            self.spark.read.schema(self.schema).parquet(output_dir), self.size
        )
        return [
            ShardFile(int(re.search(r"=(\d+)/[^/]+$", stats[0])[1]), *stats)
            for stats in file_stats
        ]

    def reshard(
        self,
        capacities: Sequence[int],
        output_dir: str,
        zones: Mapping[int, Hashable] | None = None,
    ) -> "ShardedTable":
        """Redistribute rows to shards of the given byte capacities, writing new files and a manifest to `output_dir`.

        `output_dir` must be a new directory. Rows are never split, so each transfer is off by at most one row.
        `zones` maps shards to zones, for use when cross-zone transfers cost more. The manifest is written last, and
        the old table remains the valid one until then.
        """
        routes = _build_file_routes(
            self.files, plan_min_cost_transfers(self.shard_sizes(), capacities, zones)
        )
        shard_files = [file for file in self.files if file not in routes]
        shard_files += self._rewrite(routes, f"{output_dir}/data") if routes else []
        shard_files.sort(key=lambda file: file.shard)
        manifest = {
            "schema": self.schema.jsonValue(),
            "size": self.size,
            "files": [file._asdict() for file in shard_files],
        }
        files.write_text(self.spark, f"{output_dir}/{MANIFEST}", json.dumps(manifest))
        return replace(self, files=tuple(shard_files))
