"""Allow or block URLs using a sort-merge range join against a rule table of any size.

Reversing a host's labels makes it a prefix of all its subdomains: `net.example.` is a prefix of `net.example.blog.`.
Each rule therefore covers an interval of the sorted keys, and these intervals nest. Rules and URLs are sorted together,
and a single pass maintains a stack of the active rules.

The key space is range-partitioned into slices, so a skewed host spans many slices. Each rule is replicated to every
slice it overlaps. A task holds the rules for only one chain of nested hosts at a time.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    reverse,
    sequence,
    split,
    struct,
    substring,
    xxhash64,
)

from holdfast.functions.nulls import named
from holdfast.llm.urls import ascii_lower, url_host, url_path
from holdfast.llm.workers import prepare_workers
from holdfast.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_MAX_BOUNDARY_LENGTH = 300


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


@dataclass
class _HostRules:
    """One host's rules, indexed by path and ranked by rule length, then host length, then block over allow."""

    key: bytes
    by_path: dict[bytes, tuple] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: bytes, rule: str, verdict: str) -> None:
        ranked_rule = (len(rule), len(self.key), verdict == BLOCK), rule, verdict
        self.by_path[path] = max(ranked_rule, self.by_path.get(path, ranked_rule))
        self.path_lengths.add(len(path))

    def fitting(self, path: bytes) -> Iterator[tuple]:
        return filter(
            None, (self.by_path.get(path[:length]) for length in self.path_lengths)
        )


def _match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        for key, path, rule, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "path", "rule", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                best_matches.append(
                    max(
                        (match for host in stack for match in host.fitting(path)),
                        default=(None,) * 3,
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key))
            stack[-1].add(path, rule, verdict)
        rules, verdicts = (
            pa.array([match[index] for match in best_matches], pa.string())
            for index in (1, 2)
        )
        yield pa.record_batch(
            {
                "row": batch["row"].filter(batch["rule"].is_null()),
                "rule": rules,
                "verdict": verdicts,
            }
        )


def _sample_range_boundaries(points_df: DataFrame) -> list[bytes]:
    """Estimate slice boundaries from a fixed-size sample per slice. They affect load balancing but not verdicts."""
    sample_size = (
        get_shuffle_partitions(points_df.sparkSession)
        * _SLICES_PER_TASK
        * _SAMPLES_PER_SLICE
    )
    sample_df = points_df.sample(
        min(1.0, sample_size / max(points_df.count(), 1)), seed=0
    )
    sorted_points = sorted(
        bytes(row[0])
        for row in sample_df.select(
            substring("point", 1, _MAX_BOUNDARY_LENGTH)
        ).collect()
    )
    return sorted_points[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host`, `path`, best-matching `rule` and `verdict`.

    `rules_df` has the columns `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule (host plus path) takes precedence, with ties broken by longer host
    and then block over allow. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Rules without a host or a verdict are ignored, and a
    null rule path matches every path. Each input row produces exactly one output row, even with duplicate rows or
    rules, and empty input produces empty output. All columns are shuffled once, so select only those needed first.
    """
    prepare_workers(pages_df.sparkSession)
    parsed_df = pages_df.withColumns(
        {"host": url_host(named(url)), "path": url_path(named(url))}
    ).drop("rule", "verdict")
    urls_df = parsed_df.select(
        struct(*map(named, parsed_df.columns)).alias("row"),
        _reversed_host_key(col("host")).alias("key"),
        col("path").cast("binary"),
    )
    # Salt the key to spread a host's rows across slices. The salt is a suffix, so rows stay in the same rule intervals.
    urls_df = urls_df.withColumn(
        "point",
        concat("key", F.hex(xxhash64(col("row").cast("string"))).cast("binary")),
    )
    boundaries = _sample_range_boundaries(urls_df.select("point"))

    @arrow_udf("int")
    def get_slice_id(points: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, point) for point in points.to_pylist()],
            pa.int32(),
        )

    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    intervals_df = rules_df.filter("host != '' AND verdict IS NOT NULL").select(
        _reversed_host_key(host).alias("key"),
        path.cast("binary").alias("path"),
        concat(host, path).alias("rule"),
        "verdict",
    )
    bounds_df = intervals_df.withColumns(
        {
            "first": get_slice_id("key"),
            "last": get_slice_id(concat("key", lit(b"\xff"))),
        }
    )
    replicated_rules_df = bounds_df.select(
        *intervals_df.columns, explode(sequence("first", "last")).alias("slice")
    )
    combined_df = (
        urls_df.withColumn("slice", get_slice_id("point"))
        .drop("point")
        .unionByName(replicated_rules_df, allowMissingColumns=True)
    )
    sorted_df = combined_df.repartition("slice").sortWithinPartitions(
        "key", isnull("rule")
    )
    matched_df = sorted_df.mapInArrow(
        _match_rules, sorted_df.select("row", "rule", "verdict").schema
    )
    return matched_df.select(
        "row.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )
