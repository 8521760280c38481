"""Missing-data diagnostics for any table.

A value is missing when it is null or NaN. `variables` selects the columns to inspect and defaults to all of them.
DataFrames are unordered, so order-dependent operators take an `order_by` column with unique values.
"""

import math
from collections.abc import Iterable, Sequence
from numbers import Number
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from holdfast.functions.nulls import (
    is_floating,
    is_missing,
    named,
    number,
    percent,
    percent_or_zero,
    sum_or_zero,
)
from holdfast.operators.distribution import exact_quantile
from holdfast.operators.ordering import (
    with_row_number,
    with_running_totals,
    with_slice_id,
)
from holdfast.operators.reshape import get_fields, aggregate_to_rows

Variables = Sequence[str] | None


def _count_true(flags: Sequence[Column]) -> Column:
    """Count the true flags in each row. Recursive halving keeps the expression tree shallow on very wide tables."""
    if len(flags) < 2:
        return when(flags[0], 1).otherwise(0) if flags else lit(0)
    return _count_true(flags[: len(flags) // 2]) + _count_true(flags[len(flags) // 2 :])


def _count_missing_in_row(fields: Sequence[StructField]) -> Column:
    return _count_true([is_missing(field) for field in fields])


def variable_summary(df: DataFrame, variables: Variables = None) -> DataFrame:
    """Return each variable's 1-based position and its count and percentage of missing values."""
    fields = get_fields(df, variables)
    counts = df.agg(
        array(*[count_if(is_missing(f)) for f in fields]).alias("gaps"),
        F.count("*").alias("n_cases"),
    )
    return counts.select(
        posexplode("gaps").alias("index", "n_missing"), "n_cases"
    ).select(
        get(lit([field.name for field in fields]), "index").alias("variable"),
        (col("index") + 1).alias("position"),
        "n_missing",
        "n_cases",
        percent_or_zero("n_missing", "n_cases").alias("pct_missing"),
    )


def missing_counts(df: DataFrame, variables: Variables = None) -> dict[str, int]:
    """Return the number of missing values per variable, in column order."""
    rows = sorted(
        variable_summary(df, variables).collect(), key=lambda row: row.position
    )
    return {row.variable: row.n_missing for row in rows}


def case_summary(df: DataFrame, key: str, variables: Variables = None) -> DataFrame:
    """Return each case's `key` and its count and percentage of missing values. By default the key is not checked."""
    fields = get_fields(df.drop(key) if variables is None else df, variables)
    counts = df.select(named(key), _count_missing_in_row(fields).alias("n_missing"))
    return counts.withColumn(
        "pct_missing", percent_or_zero("n_missing", lit(len(fields)))
    )


def variable_table(df: DataFrame, variables: Variables = None) -> DataFrame:
    """Count variables by number of missing values. Equal counts suggest columns that are missing together."""
    return variable_table_from_summary(
        variable_summary(df, variables), len(get_fields(df, variables))
    )


def variable_table_from_summary(summary: DataFrame, n_variables: int) -> DataFrame:
    """Derive `variable_table` from a `variable_summary` result without rescanning the source table."""
    return (
        summary.groupBy(col("n_missing").alias("n_missing_in_variable"))
        .agg(F.count("*").cast("int").alias("n_variables"))
        .withColumn("pct_variables", percent("n_variables", lit(n_variables)))
        .orderBy(desc("n_missing_in_variable"))
    )


def case_histogram(df: DataFrame, variables: Variables = None) -> DataFrame:
    """Count cases by number of missing values, including empty bins between the observed minimum and maximum."""
    counts = df.groupBy(
        _count_missing_in_row(get_fields(df, variables)).alias("gaps")
    ).count()
    # The map size is bounded by the number of columns plus one.
    histogram = counts.agg(
        map_from_entries(collect_list(struct("gaps", "count"))).alias("cases"),
        sequence(F.min("gaps"), F.max("gaps")).alias("bins"),
        F.sum("count").alias("all_cases"),
    )
    n_cases = coalesce(try_element_at("cases", "n_missing_in_case"), lit(0))
    return histogram.withColumn("n_missing_in_case", explode("bins")).select(
        "n_missing_in_case",
        n_cases.alias("n_cases"),
        percent(n_cases, "all_cases").alias("pct_cases"),
    )


def case_table(df: DataFrame, variables: Variables = None) -> DataFrame:
    """Return the non-empty bins of `case_histogram`, in descending order of missing count."""
    return (
        case_histogram(df, variables)
        .filter(col("n_cases") > 0)
        .orderBy(desc("n_missing_in_case"))
    )


def totals_from_case_table(case_counts: DataFrame, n_variables: int) -> DataFrame:
    """Derive `missingness_totals` from a `case_table` result without rescanning the source table."""
    n_missing = col("n_missing_in_case")
    n_cases = col("n_cases")
    return case_counts.agg(
        sum_or_zero(n_cases).alias("n_cases"),
        lit(n_variables).alias("n_variables"),
        sum_or_zero(n_cases * n_missing).alias("n_missing"),
        sum_or_zero(n_cases * (n_variables - n_missing)).alias("n_complete"),
        sum_or_zero(when(n_missing == 0, n_cases)).alias("n_complete_cases"),
    )


def missingness_totals(df: DataFrame, variables: Variables = None) -> DataFrame:
    """Return one row with the counts of cases, variables, missing and non-missing values, and complete cases."""
    return totals_from_case_table(
        case_table(df, variables), len(get_fields(df, variables))
    )


def _with_running_missing_counts(
    df: DataFrame, variable: str, order_by: str, by: Sequence[str]
) -> DataFrame:
    """Flag missing values as `_gap` and add running counts of missing (`_na`) and complete (`_ok`) rows per group."""
    field, *_ = get_fields(df, [variable, order_by, *by])
    flagged_df = df.select(
        *map(named, by),
        named(order_by).alias("_order"),
        is_missing(field).alias("_gap"),
    )
    missing_flag = col("_gap")
    counts = with_slice_id(flagged_df, "_order").withColumns(
        {"_na": missing_flag.cast("int"), "_ok": (~missing_flag).cast("int")}
    )
    return with_running_totals(counts, ["_na", "_ok"], "_order", by)


def variable_spans(
    df: DataFrame, variable: str, span_size: int, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count missing and complete rows in consecutive spans of `span_size`. Only a group's last span may be shorter."""
    if span_size < 1:
        raise ValueError(f"A span must hold at least one row, not {span_size}")
    return (
        _with_running_missing_counts(df, variable, order_by, by)
        .groupBy(
            *map(named, by),
            expr(f"(_na_so_far + _ok_so_far - 1) div {span_size:d}").alias(
                "span_counter"
            ),
        )
        .agg(F.count("*").alias("n_in_span"), count_if("_gap").alias("n_missing"))
        .withColumn("n_complete", col("n_in_span") - col("n_missing"))
        .withColumn("pct_missing", percent("n_missing", "n_in_span"))
        .withColumn("pct_complete", 100 - col("pct_missing"))
    )


def _aggregate_runs(
    df: DataFrame, variable: str, order_by: str, by: Sequence[str]
) -> DataFrame:
    # Gaps and islands: the running count of the opposite row type is constant within a run and differs between runs
    # of the same type, regardless of partitioning.
    run_id = when(col("_gap"), col("_ok_so_far")).otherwise(col("_na_so_far"))
    return (
        _with_running_missing_counts(df, variable, order_by, by)
        .groupBy(*map(named, by), "_gap", run_id.alias("_run"))
        .agg(F.min("_order").alias("starts_at"), F.count("*").alias("run_length"))
        .withColumn("is_na", when(col("_gap"), "missing").otherwise("complete"))
        .drop("_gap", "_run")
    )


def get_missing_runs(
    df: DataFrame, variable: str, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the alternating 'missing' and 'complete' runs with `run_no`, `starts_at`, `run_length` and `is_na`."""
    runs = with_row_number(
        _aggregate_runs(df, variable, order_by, by), ["starts_at"], by, "run_no"
    )
    return runs.select(*map(named, by), "run_no", "starts_at", "run_length", "is_na")


def summarize_runs(
    df: DataFrame, variable: str, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the run count, row count, and length and start of the earliest longest run, per group and run type."""
    first_longest_run = F.min(struct(-col("run_length"), "starts_at"))
    return (
        _aggregate_runs(df, variable, order_by, by)
        .groupBy(*map(named, by), "is_na")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("run_length").alias("n_rows"),
            F.max("run_length").alias("longest_run"),
            first_longest_run["starts_at"].alias("longest_starts_at"),
        )
    )


def rank_variables_by_missing_count(
    df: DataFrame, ascending: bool = False
) -> dict[str, int]:
    """Return missing counts per variable, sorted in descending order by default. Ties keep their column order."""
    return dict(
        sorted(
            missing_counts(df).items(), key=lambda item: item[1], reverse=not ascending
        )
    )


def sort_columns_by_missing_count(df: DataFrame, ascending: bool = False) -> DataFrame:
    """Reorder the columns according to `rank_variables_by_missing_count`."""
    return df.select(*map(named, rank_variables_by_missing_count(df, ascending)))


def build_shadow_matrix(
    df: DataFrame,
    variables: Variables = None,
    *,
    bind: bool = False,
    only_missing: bool = False,
    missing_label: str = "Missing",
    present_label: str = "Not Missing",
    suffix: str = "_na",
) -> DataFrame:
    """Build a shadow matrix with one missing-value indicator column per variable.

    `bind` appends the indicators to the input columns; otherwise only the indicators are returned. `only_missing`
    skips variables with no missing values, which requires an extra scan.
    """
    if only_missing:
        variables = [
            name for name, count in missing_counts(df, variables).items() if count
        ]
    indicator_cols = [
        when(is_missing(field), missing_label)
        .otherwise(present_label)
        .alias(field.name + suffix)
        for field in get_fields(df, variables)
    ]
    return df.select("*", *indicator_cols) if bind else df.select(indicator_cols)


def _matches_missing_code(field: StructField, codes: Sequence[Any]) -> Column:
    """Match a column against type-compatible codes only, as Spark would otherwise cast strings to numbers or fail."""
    value = named(field.name)
    matches_any = lit(False)
    for code in codes:
        if code is None:
            is_compatible = isinstance(field.dataType, StringType)
            matches = value.isNull()
        elif isinstance(code, float) and math.isnan(code):
            is_compatible = is_floating(field)
            matches = is_missing(field)
        elif isinstance(code, (bool, str, Number)):
            spark_type = (
                BooleanType
                if isinstance(code, bool)
                else StringType if isinstance(code, str) else NumericType
            )
            is_compatible = isinstance(field.dataType, spark_type)
            matches = value == code
        else:
            raise TypeError(
                f"A code must be text, a number, a boolean or None, not {type(code).__name__}"
            )
        if is_compatible:
            matches_any |= matches
    return matches_any


def count_missing_codes(
    df: DataFrame, codes: Any, variables: Variables = None
) -> DataFrame:
    """Return each variable's count `n` of sentinel values that represent missing data, such as 'N/A' or -99.

    `codes` is a single code or an iterable of codes, possibly of mixed types. None matches nulls in string columns;
    NaN matches missing values in floating-point columns.
    """
    codes = (
        list(codes)
        if isinstance(codes, Iterable) and not isinstance(codes, str)
        else [codes]
    )
    aggregations = {
        field.name: [
            count_if(_matches_missing_code(field, codes)).alias("n"),
            lit(field.dataType.simpleString()).alias("original_type"),
        ]
        for field in get_fields(df, variables)
    }
    return aggregate_to_rows(df, "variable", aggregations)


def count_missing_patterns(df: DataFrame, variables: Variables = None) -> DataFrame:
    """Count the rows for each missingness pattern, identified by one `<variable>_na` flag per variable."""
    flags = {
        f"{field.name}_na": is_missing(field) for field in get_fields(df, variables)
    }
    counts = df.groupBy(*[flag.alias(name) for name, flag in flags.items()]).agg(
        F.count("*").alias("n_rows")
    )
    flag_cols = [named(name) for name in flags]
    return counts.select(
        *flag_cols, _count_true(flag_cols).alias("n_missing_variables"), "n_rows"
    )


def count_missing_from_patterns(pattern_counts: DataFrame) -> DataFrame:
    """Derive each variable's missing count from `count_missing_patterns` output without rescanning the source table."""
    aggregations = {
        flag.removesuffix("_na"): [
            sum_or_zero(when(named(flag), col("n_rows"))).alias("n_missing")
        ]
        for flag in pattern_counts.columns
        if flag.endswith("_na")
    }
    return aggregate_to_rows(pattern_counts, "variable", aggregations)


def build_sorted_missing_matrix(
    df: DataFrame, sort_by: str, order_by: str, variables: Variables = None
) -> DataFrame:
    """Return each row's `position` in `sort_by` order (nulls last) and a `mask` with '1' for each missing value."""
    mask = concat(
        *[
            when(is_missing(field), "1").otherwise("0")
            for field in get_fields(df, variables)
        ]
    )
    mask_df = df.select(named(order_by), named(sort_by), mask.alias("mask"))
    ranked_df = with_row_number(
        mask_df, [named(sort_by).asc_nulls_last(), named(order_by)]
    )
    return ranked_df.select(named(order_by), "position", named(sort_by), "mask")


def check_structural_missingness(
    df: DataFrame, variables: Sequence[str], parent_col: str
) -> DataFrame:
    """Check whether each variable is missing only in rows where its parent service column is 'No'."""
    aggregations = {
        field.name: [
            count_if(is_missing(field)).alias("n_missing"),
            count_if(is_missing(field) & (named(parent_col) == "No")).alias(
                "n_missing_without"
            ),
            count_if(is_missing(field) & (named(parent_col) == "Yes")).alias(
                "n_missing_with"
            ),
        ]
        for field in get_fields(df, variables)
    }
    counts = aggregate_to_rows(df, "variable", aggregations)
    return counts.withColumn("explained", col("n_missing") == col("n_missing_without"))


def compute_rates_by_missingness(
    df: DataFrame, variables: Sequence[str], event: Column
) -> DataFrame:
    """Compute the event rate separately for rows where each variable is missing and where it is present."""

    def build_aggregations(missing_flag: Column) -> list[Column]:
        n_missing = count_if(missing_flag)
        n_events_when_missing = count_if(missing_flag & col("_event"))
        return [
            n_missing.alias("n_missing"),
            try_divide(n_events_when_missing, n_missing).alias("rate_missing"),
            try_divide(
                count_if("_event") - n_events_when_missing, F.count("*") - n_missing
            ).alias("rate_present"),
        ]

    aggregations = {
        field.name: build_aggregations(is_missing(field))
        for field in get_fields(df, variables)
    }
    return aggregate_to_rows(df.withColumn("_event", event), "variable", aggregations)


def impute(
    df: DataFrame, variables: Sequence[str], strategy: str = "mean"
) -> DataFrame:
    """Impute each numeric variable with its 'mean' or exact 'median', and flag the affected rows as `imputed`."""
    fields = get_fields(df, variables)
    if strategy == "mean":
        fill_values = (
            df.agg(*[avg(number(name)).alias(name) for name in variables])
            .first()
            .asDict()
        )
    elif strategy == "median":
        fill_values = exact_quantile(df, variables, 0.5)
    else:
        raise ValueError(f"The strategy must be 'mean' or 'median', not {strategy!r}")
    imputed_cols = {
        name: coalesce(number(name), lit(fill_value))
        for name, fill_value in fill_values.items()
    }
    return df.withColumns(
        {**imputed_cols, "imputed": _count_missing_in_row(fields) > 0}
    )
