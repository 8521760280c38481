"""Test mixture targets against hand-computed values, and sampling thresholds against a sort by hash."""

import random
import re
from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.llm.mixing import Mixture
from holdfast.llm.queries import SOURCE_TARGETS_SQL, source_mixture
from holdfast.sources.inputs import create_small_df
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_rows_equal, get_physical_plan

SCHEMA = "doc_id long, text string, source string"
MIXTURE = Mixture((3, 1, 2), budget_share=1.5, max_passes=2)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 3, 1, 2 and 3. With a budget of 1,500 words, B is capped
    # in the first round and the null source after redistribution.
    sizes = {"B": 50, "a": 400, "\xe9": 280, None: 270}
    docs = create_small_df(
        spark, [(n, "w " * n, source) for source, n in sizes.items()], SCHEMA
    )
    actual = MIXTURE.account(docs).select("source_size", "target")
    assert_rows_equal(actual, [(50, 100.0), (400, 300.0), (280, 560.0), (270, 540.0)])
    capped = (
        Mixture({"a": 1, None: 5}, budget_share=9)
        .account(docs)
        .select("source_size", "copies")
    )
    assert_rows_equal(capped, [(50, 0), (400, 2), (280, 0), (270, 2)])


def test_sample_is_hash_ordered_prefix_closest_to_target_and_grows_with_budget(
    spark, no_broadcasts
):
    rng = random.Random(0)
    rows = [
        (id, "w\t" * rng.randint(1, 30), rng.choice(["hot"] * 7 + ["b", "c", "d"]))
        for id in range(20_000)
    ]
    docs = create_small_df(spark, rows, SCHEMA)
    allocation = MIXTURE.account(docs)
    actual = (
        allocation.join(docs.select("doc_id", *MIXTURE._keys()), "doc_id")
        .toPandas()
        .sort_values("hash")
    )
    for _, group in actual.groupby("source"):
        passes, remainder = divmod(group.target.iloc[0], group["size"].sum())
        assert (
            group.copies
            == passes + (group["size"].cumsum() - group["size"] / 2 <= round(remainder))
        ).all()
        assert abs((group.copies * group["size"]).sum() - group.target.iloc[0]) <= 16

    assert_rows_equal(MIXTURE.account(docs.repartition(7)), allocation)
    smaller_allocation = (
        replace(MIXTURE, budget_share=1.2)
        .account(docs)
        .select("doc_id", col("copies").alias("fewer"))
    )
    assert allocation.join(smaller_allocation, "doc_id").selectExpr(
        "min(copies - fewer)", "max(copies - fewer)"
    ).first() == (0, 1)


def test_handles_edge_case_rows_and_column_name_collisions_without_python_udfs(spark):
    rows = [
        (1, None, "void"),
        (2, " ", "void"),
        (3, "w " * 300_000, "a"),
        (None, "x y", "a"),
        *[(4, "z", None)] * 2,
    ]
    extra_columns = dict.fromkeys(["copies", "hash", "row", "a.b"], lit("mine"))
    mixed = replace(MIXTURE, budget_share=2).apply(
        create_small_df(spark, rows, SCHEMA).withColumns(extra_columns)
    )
    assert_rows_equal(mixed, [(*row, *["mine"] * 4) for row in rows[2:] * 2])
    assert not re.search("Python|Pandas|Arrow|Sort", get_physical_plan(mixed))


def test_empty_input_returns_empty_mixture(spark):
    assert MIXTURE.apply(create_small_df(spark, [], SCHEMA)).collect() == []


def test_query_sizes_and_targets_match_reference_sql(spark, supplied_tables):
    actual = source_mixture(spark, supplied_tables)
    assert_rows_equal(
        actual.drop("taken", "copies"),
        run_duckdb_query(SOURCE_TARGETS_SQL, supplied_tables),
    )
    assert actual.where("taken > 2 * size").count() == 0
    source_totals = actual.groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    )
    assert source_totals.where("abs(taken - target) > largest / 2 + 1").count() == 0
