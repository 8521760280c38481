"""Tests for the missing-data operators, using DataFrames small enough to verify manually."""

from datetime import date

import pytest
from pyspark.sql.functions import date_add, lit

from holdfast.operators import missingness
from holdfast.plans.missing_data.forms import diagnose_missing_data
from tests.support import NAN, assert_rows_equal

VARIABLES = ["weight", "unit price", "label.text"]


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (50, 8.0, 1, "N/A"),
        (10, 2.0, None, "fig"),
        (40, -99.0, -99, "-99"),
        (21, None, 3, None),
        (20, NAN, 2, ""),
    ]
    return spark.createDataFrame(
        rows, "entry int, weight double, `unit price` int, `label.text` string"
    )


def test_null_and_nan_count_as_missing_but_sentinel_codes_do_not(table):
    assert missingness.missing_counts(table, VARIABLES) == {
        "weight": 2,
        "unit price": 1,
        "label.text": 1,
    }
    assert_rows_equal(
        missingness.missingness_totals(table, VARIABLES), [(5, 3, 4, 11, 2)]
    )


def test_distribution_tables_sort_by_missing_count_descending(table):
    assert missingness.variable_table(table, VARIABLES).collect() == [
        (2, 1, 100 / 3),
        (1, 2, 200 / 3),
    ]
    assert missingness.case_table(table, VARIABLES).collect() == [
        (2, 1, 20.0),
        (1, 2, 40.0),
        (0, 2, 40.0),
    ]


def test_histogram_includes_empty_bins(table):
    histogram = missingness.case_histogram(table.filter("entry IN (21, 50)"), VARIABLES)
    assert_rows_equal(histogram, [(0, 1, 50.0), (1, 0, 0.0), (2, 1, 50.0)])


def test_case_summary_excludes_key_column_from_variables(table):
    assert missingness.case_summary(table, "entry").filter("entry = 21").first() == (
        21,
        2,
        200 / 3,
    )


def test_spans_follow_sort_order_and_only_last_span_is_partial(table):
    spans = missingness.variable_spans(table, "weight", 2, "entry")
    assert_rows_equal(
        spans,
        [(0, 2, 1, 1, 50.0, 50.0), (1, 2, 1, 1, 50.0, 50.0), (2, 1, 0, 1, 0.0, 100.0)],
    )


def test_adjacent_null_and_nan_form_one_run(table):
    runs = missingness.get_missing_runs(table, "weight", "entry")
    assert_rows_equal(
        runs, [(1, 10, 1, "complete"), (2, 20, 2, "missing"), (3, 40, 2, "complete")]
    )


def test_runs_support_ordering_by_date(table):
    dated_df = table.withColumn("day", date_add(lit(date(2025, 1, 1)), "entry"))
    runs = missingness.get_missing_runs(dated_df, "weight", "day").filter(
        "is_na = 'missing'"
    )
    assert_rows_equal(runs, [(2, date(2025, 1, 21), 2, "missing")])


def test_runs_continue_across_slice_boundaries(spark):
    readings = spark.range(0, 30_000, 1, 5).selectExpr(
        "id", "if(id BETWEEN 100 AND 25099, null, 1) AS reading"
    )
    runs = missingness.get_missing_runs(readings, "reading", "id")
    assert_rows_equal(
        runs,
        [
            (1, 0, 100, "complete"),
            (2, 100, 25_000, "missing"),
            (3, 25_100, 4_900, "complete"),
        ],
    )


def test_column_sort_is_stable_in_both_directions(table):
    assert missingness.sort_columns_by_missing_count(table).columns == [
        *VARIABLES,
        "entry",
    ]
    assert missingness.sort_columns_by_missing_count(table, ascending=True).columns == [
        "entry",
        "unit price",
        "label.text",
        "weight",
    ]


def test_shadow_matrix_returns_only_shadow_columns_with_custom_labels(table):
    subset_df = table.filter("entry < 21")
    shadow_df = missingness.build_shadow_matrix(
        subset_df, only_missing=True, missing_label="?", present_label=""
    )
    assert shadow_df.columns == ["weight_na", "unit price_na"]
    assert_rows_equal(shadow_df, [("", "?"), ("?", "")])


@pytest.mark.parametrize(
    "codes, counts",
    [
        ("N/A", [0, 0, 1]),
        (-99, [1, 1, 0]),
        (["N/A", "", -99.0], [1, 1, 2]),
        ([None], [0, 0, 1]),
        (NAN, [2, 0, 0]),
    ],
)
def test_missing_codes_match_only_compatible_column_types(table, codes, counts):
    assert_rows_equal(
        missingness.count_missing_codes(table, codes, VARIABLES),
        zip(VARIABLES, counts, ["double", "int", "string"]),
    )


def test_pattern_totals_match_missing_counts(table):
    patterns = missingness.count_missing_patterns(table, VARIABLES)
    assert patterns.count() == 4
    assert dict(
        missingness.count_missing_from_patterns(patterns).collect()
    ) == missingness.missing_counts(table, VARIABLES)


@pytest.mark.parametrize(
    "strategy, weight, price", [("mean", -89 / 3, -23.25), ("median", 2.0, 1.5)]
)
def test_imputes_each_column_independently(table, strategy, weight, price):
    imputed_df = missingness.impute(
        table.drop("label.text"), ["weight", "unit price"], strategy
    ).filter("imputed")
    assert_rows_equal(
        imputed_df,
        [(10, 2.0, price, True), (20, weight, 2.0, True), (21, weight, 3.0, True)],
    )


@pytest.mark.parametrize("strategy", ["mean", "median"])
def test_imputing_all_missing_column_returns_nulls(table, strategy):
    imputed_df = missingness.impute(
        table.filter("entry IN (20, 21)").select("weight"), ["weight"], strategy
    )
    assert_rows_equal(imputed_df, [(None, True)] * 2)


@pytest.mark.parametrize(
    "call, error",
    [
        (lambda df: missingness.variable_spans(df, "height", 2, "entry"), KeyError),
        (lambda df: missingness.variable_spans(df, "weight", 0, "entry"), ValueError),
        (lambda df: missingness.get_missing_runs(df, "height", "entry"), KeyError),
        (lambda df: missingness.count_missing_patterns(df, ["height"]), KeyError),
        (lambda df: missingness.impute(df, ["height"]), KeyError),
        (lambda df: missingness.impute(df, ["weight"], "mode"), ValueError),
    ],
)
def test_rejects_invalid_arguments(table, call, error):
    with pytest.raises(error):
        call(table)


def test_diagnose_missing_data_accepts_arbitrary_schema_and_writes_all_datasets(
    table, workspace
):
    assert_rows_equal(
        diagnose_missing_data(workspace, table, "entry", "weight", span=2),
        [(5, 3, 4, 11, 2, 4)],
    )
    row_counts = {
        "variables": 3,
        "cases": 5,
        "variable_table": 2,
        "case_table": 3,
        "spans": 3,
        "runs": 3,
        "codes": 3,
    }
    assert {
        name: workspace.dataset(f"missing_data/{name}").count() for name in row_counts
    } == row_counts
    assert workspace.dataset("missing_data/shadow").columns == [
        *table.columns,
        *[f"{name}_na" for name in VARIABLES],
    ]
