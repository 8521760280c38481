"""Test the min-cost flow against its known optimum, and resharded tables against their source rows."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm.flow import plan_min_cost_transfers
from holdfast.llm.queries import balanced_shards
from holdfast.llm.sharding import ShardedTable
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, read_arrow


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("seed", range(30))
def test_transfers_minimize_bytes_moved_and_cross_zone_traffic(seed):
    rng = random.Random(seed)
    sizes = {shard: rng.randint(0, 100) for shard in range(rng.randint(1, 12))}
    capacities = [rng.randint(0, 100) for _ in range(rng.randint(1, 12))]
    capacities[-1] += max(sum(sizes.values()) - sum(capacities), 0)
    zones = {shard: rng.choice("xyz") for shard in range(12)}
    transfers = plan_min_cost_transfers(sizes, capacities, zones)
    shard_surpluses = {
        shard: sizes.get(shard, 0) - dict(enumerate(capacities)).get(shard, 0)
        for shard in zones
    }
    assert all(
        sum(n for src, _, n in transfers if src == shard) == size
        for shard, size in sizes.items()
    )
    assert all(
        sum(n for _, dst, n in transfers if dst == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )
    assert sum(n for src, dst, n in transfers if src != dst) == sum(
        max(surplus, 0) for surplus in shard_surpluses.values()
    )
    zone_surpluses = [
        sum(
            surplus
            for shard, surplus in shard_surpluses.items()
            if zones[shard] == zone
        )
        for zone in "xyz"
    ]
    assert sum(n for src, dst, n in transfers if zones[src] != zones[dst]) == sum(
        max(surplus, 0) for surplus in zone_surpluses
    )


def test_min_cost_flow_handles_ten_thousand_shards_and_rejects_insufficient_capacity():
    assert (
        len(plan_min_cost_transfers(dict.fromkeys(range(10_000), 11), [10] * 11_000))
        == 20_000
    )
    with pytest.raises(ValueError, match="capacities"):
        plan_min_cost_transfers({0: 3}, [1, 1])


def test_reshard_rewrites_only_files_with_outgoing_transfers(spark, tmp_path):
    source = tmp_path / "odd name 100%"
    source.mkdir()
    for file_index, n in enumerate([100, 100, 100, 60, 140]):
        ids = range(1000 * file_index, 1000 * file_index + n)
        pq.write_table(
            pa.table({"doc_id": ids, "text": ["123456789"] * n}),
            source / f"part[{file_index}].parquet",
            25,
        )
    original = ShardedTable.adopt(spark, str(source), 2)
    assert original.shard_sizes() == {0: 3400, 1: 1600}

    resharded = original.reshard([2500, 1700, 800], str(tmp_path / "three"))
    assert resharded.shard_sizes() == {0: 2500, 1: 1700, 2: 800}
    assert [file.n_rows for file in set(original.files) - set(resharded.files)] == [140]
    assert (
        original.rows()
        .select("doc_id", "shard")
        .subtract(resharded.rows().select("doc_id", "shard"))
        .count()
        == 90
    )
    assert (
        resharded.reshard([2500, 1700, 800], str(tmp_path / "same")).files
        == resharded.files
    )

    merged = ShardedTable.load(spark, str(tmp_path / "three")).reshard(
        [5000], str(tmp_path / "one")
    )
    assert merged.shard_sizes() == {0: 5000}
    for table in (resharded, merged):
        assert_contiguous_slots(table.rows().collect())
        assert_rows_equal(
            table.rows().drop("shard", "slot"), spark.read.parquet(str(source))
        )


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, no_broadcasts
):
    texts = [None, "", "\xe9" * 200_000, *["same"] * 30]
    extra_columns = {
        name: ["mine"] * len(texts)
        for name in ("shard_0", "_metadata", "uri", "row", "size", "slot")
    }
    pq.write_table(
        pa.table({"doc_id": [None, 1, 2, *[3] * 30], "text": texts, **extra_columns}),
        tmp_path / "docs.parquet",
    )
    original = ShardedTable.adopt(spark, str(tmp_path / "docs.parquet"), 4)
    actual = original.reshard(
        original.equal_capacities(4), str(tmp_path / "new")
    ).rows()
    assert_contiguous_slots(actual.collect())
    assert_rows_equal(
        actual.drop("shard", "slot"),
        spark.read.parquet(str(tmp_path / "docs.parquet")).drop("slot"),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert balanced_shards(spark, str(tmp_path)).collect() == []


def test_rejects_table_with_partition_columns(spark, tmp_path):
    documents(spark, [(1, "a")]).write.partitionBy("doc_id").parquet(f"{tmp_path}/docs")
    with pytest.raises(ValueError, match="folder names"):
        ShardedTable.adopt(spark, f"{tmp_path}/docs", 2)


def test_query_balances_shard_sizes_and_preserves_all_documents(spark, supplied_tables):
    result = balanced_shards(spark, supplied_tables)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_arrow(supplied_tables, "documents").to_pylist()
    }
    expected = [
        (id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for id, text in texts.items()
    ]
    assert_rows_equal(result.drop("shard", "slot"), expected)
    assert_contiguous_slots(result.collect())
    sizes = dict(result.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(16))
    assert max(abs(size - sum(sizes.values()) / 16) for size in sizes.values()) <= max(
        map(len, texts.values())
    )
