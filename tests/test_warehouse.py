"""Tests for the persisted outputs and rerun behavior of the warehouse jobs."""

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from holdfast.jobs import get_reference_sql
from holdfast.plans.quality.reports import check_customers
from holdfast.plans.warehouse.build import build_warehouse
from holdfast.plans.warehouse.updates import (
    CurrentCustomers,
    iter_update_batches,
    upsert_customer_updates,
)
from holdfast.sources.inputs import get_extract_fingerprint, read_customers, read_table
from holdfast.sources.workspace import Workspace
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    count_shuffled_rows,
)


def test_negative_charge_is_warning_and_duplicate_id_is_error(spark, tiny_tables):
    retained_df = (
        read_customers(spark, tiny_tables)
        .filter("customer_status = 'Stayed'")
        .orderBy(desc("customer_id"))
    )
    customer_df = retained_df.limit(1).withColumn("monthly_charge", lit(-4.0))
    report = check_customers(customer_df)
    assert [result.status for result in report.results] == ["pass"] * 4 + ["warn"]
    assert not report.has_errors
    assert check_customers(customer_df.union(customer_df)).errors == [
        ("customer_id_unique", "error", 2)
    ]


def test_strict_and_selective_builds(spark, spoiled_tables, workspace):
    def run_build(**options):
        return build_warehouse(
            spark, spoiled_tables, output_dir=workspace.root, **options
        ).collect()

    silver, *downstream = run_build(strict=True)
    assert (silver.status, {model.status for model in downstream}) == (
        "failed",
        {"skipped"},
    )
    for _ in range(2):
        assert run_build(select=["gold_customer_data"]) == [
            ("gold_customer_data", silver.row_count, 0, "blocked")
        ]
    with pytest.raises(KeyError, match="platinum"):
        run_build(select=["platinum"])


def test_csv_export_preserves_special_characters_and_float_precision(spark, workspace):
    texts = [
        None,
        "",
        " padded ",
        '"',
        "a,b",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "back\\slash",
        "null",
        "#",
        "ünï \U0001f600",
    ]
    numbers = [None, NAN, 0.1 + 0.2, 5e-324, -0.0, 1.7976931348623157e308]
    df = spark.createDataFrame(
        [(text, number) for text in texts for number in numbers],
        "text string, number double",
    )
    workspace.export_csv("odd", df)
    assert sorted(
        map(repr, workspace.read_export("odd", df.schema).collect())
    ) == sorted(map(repr, df.collect()))


def test_workspace_rejects_writes_to_paths_and_tables_it_does_not_own(
    spark, workspace, tmp_path
):
    unowned_file = tmp_path / "workspace" / "datasets" / "theirs" / "notes.txt"
    unowned_file.parent.mkdir(parents=True)
    unowned_file.write_text("kept")
    with pytest.raises(FileExistsError, match="refusing"):
        workspace.replace_dataset("theirs", spark.range(1))
    assert unowned_file.read_text() == "kept"
    spark.range(3).write.saveAsTable("default.managed_elsewhere")
    with pytest.raises(ValueError, match="refusing"):
        workspace.replace_table("default.managed_elsewhere", spark.range(1))
    with pytest.raises(ValueError, match="plain output name"):
        workspace.replace_dataset("../outside", spark.range(1))
    assert spark.table("default.managed_elsewhere").count() == 3


def test_failed_write_is_unreadable_and_recovers_on_rerun(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "with space"))
    table_name = "gold.numbers"
    workspace.replace_table(table_name, spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        workspace.replace_table(
            table_name, spark.range(9).coalesce(1).selectExpr("1 div (id - 8) AS id")
        )
    with pytest.raises(FileNotFoundError, match="run its job again"):
        workspace.table(table_name)
    assert not spark.catalog.tableExists(table_name)

    workspace.replace_table(table_name, spark.range(6))
    for df in (
        spark.table(table_name),
        spark.read.parquet(f"{tmp_path}/with space/gold/numbers"),
    ):
        assert_rows_equal(df, spark.range(6))


def test_merge_is_unaffected_by_batch_order_replays_and_compaction(
    spark, spoiled_tables, workspace
):
    table = CurrentCustomers(workspace)
    table.start_from(
        read_customers(spark, spoiled_tables),
        get_extract_fingerprint(spark, spoiled_tables),
    )
    first_batch, second_batch, third_batch = iter_update_batches(
        read_table(spark, spoiled_tables, "customer_updates"), 3
    )
    table.merge(third_batch)
    table.compact(above=0)
    table.merge(first_batch)
    table.merge(second_batch)
    assert_matches_sql(
        table.read(), get_reference_sql(upsert_customer_updates), spoiled_tables
    )

    table.compact(above=0)
    replayed_df = upsert_customer_updates(
        spark, spoiled_tables, output_dir=workspace.root, batches=2
    )
    assert_matches_sql(
        replayed_df, get_reference_sql(upsert_customer_updates), spoiled_tables
    )
    assert spark.table(
        f"silver.current_customers_changes_{workspace.note('current_customers')['side']}"
    ).isEmpty()


def test_new_extract_reinitializes_merged_table(
    spark, tiny_tables, supplied_tables, workspace
):
    upsert_customer_updates(spark, tiny_tables, output_dir=workspace.root, batches=1)
    merged_df = upsert_customer_updates(
        spark, supplied_tables, output_dir=workspace.root, batches=1
    )
    assert_matches_sql(
        merged_df, get_reference_sql(upsert_customer_updates), supplied_tables
    )


def test_single_row_merge_does_not_shuffle_target_table(
    large_table_session, supplied_tables
):
    large_table_session.conf.set("spark.sql.shuffle.partitions", 4)
    table = CurrentCustomers(Workspace(large_table_session))
    updates = read_table(large_table_session, supplied_tables, "customer_updates")
    table.start_from(read_customers(large_table_session, supplied_tables), "first")
    table.merge(updates.filter("update_id % 2 = 0"))
    table.compact(above=0)
    table.merge(updates)
    single_update = updates.filter(
        col("update_id") == updates.dropna(subset="customer_id").first().update_id
    )
    changes = table.news_in(
        single_update.withColumn("changed_at", expr("changed_at + INTERVAL 1 YEAR"))
    )
    assert len(changes.collect()) == 1
    assert 1 <= count_shuffled_rows(changes) <= 6
