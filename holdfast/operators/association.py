"""Association measures and significance tests between variables. All columns are processed in the same scan."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from holdfast.functions.nulls import number, sum_or_zero
from holdfast.functions.tails import chi_square_p, normal_two_sided_p
from holdfast.operators.distribution import quantile
from holdfast.operators.ordering import (
    SLICE,
    with_running_totals,
    with_slice_id,
    with_group_totals,
)
from holdfast.operators.reshape import (
    get_fields,
    melt_numeric,
    melt_text,
    add_placeholder_rows,
)

SIGNIFICANCE_LEVEL = 0.05


def is_significant() -> Column:
    return coalesce(col("p_value") < SIGNIFICANCE_LEVEL, lit(False))


def correlations(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation for each column pair, over the `n` rows where both values are present.

    The correlation is null when either column is constant in those rows. Constant columns are detected by comparing
    min and max, since a variance merged across tasks may not be exactly zero.
    """
    left_cols, right_cols = map(list, zip(*column_pairs))
    names = [
        field.name for field in get_fields(df, dict.fromkeys(left_cols + right_cols))
    ]
    numeric_df = df.select(array(*map(number, names)).alias("numbers"))
    # Add a null placeholder row so every column pair gets a result row even when the input is empty.
    numeric_df = numeric_df.union(df.sparkSession.range(0, 1, 1, 1).select(lit(None)))

    def lookup_by_pair(items: list) -> Column:
        return get(lit(items), "pair")

    x, y = (
        get("numbers", lookup_by_pair([names.index(name) for name in cols]))
        for cols in (left_cols, right_cols)
    )
    points = numeric_df.withColumn(
        "pair", explode(lit(list(range(len(left_cols)))))
    ).select(
        "pair", when(y.isNotNull(), x).alias("x"), when(x.isNotNull(), y).alias("y")
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = when(
        both_vary, try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    )
    is_perfect = (F.abs(r) > 1) | (
        lookup_by_pair(left_cols) == lookup_by_pair(right_cols)
    )
    return (
        points.groupBy("pair")
        .agg(
            count("x").alias("n"),
            when(is_perfect, signum(r)).otherwise(r).alias("correlation"),
        )
        .select(
            lookup_by_pair(left_cols).alias("variable_a"),
            lookup_by_pair(right_cols).alias("variable_b"),
            "n",
            "correlation",
        )
    )


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the correlation matrix in long format. Only the upper triangle is computed, then mirrored."""
    upper_triangle = correlations(df, list(combinations_with_replacement(variables, 2)))
    mirrored_pairs = array_distinct(
        array(array("variable_a", "variable_b"), array("variable_b", "variable_a"))
    )
    return upper_triangle.withColumn("cell", explode(mirrored_pairs)).select(
        col("cell")[0].alias("variable_a"),
        col("cell")[1].alias("variable_b"),
        "n",
        "correlation",
    )


def crosstabs(
    df: DataFrame, variables: Sequence[str], target: str, levels: Sequence[str]
) -> DataFrame:
    """Build each column's contingency table against the given target levels, with `observed` and `expected` counts.

    Null categories are excluded. Zero-count cells are included, unless the level has no observations for that column.
    """
    level_cols = {f"level_{index}": level for index, level in enumerate(levels)}
    category_counts = (
        melt_text(df.filter(col(target).isin(*levels)), variables, [target])
        .filter(col("value").isNotNull())
        .groupBy("variable", "value")
        .agg(
            *[
                count_if(col(target) == level).alias(name)
                for name, level in level_cols.items()
            ]
        )
        .withColumn("rows", sum(map(col, level_cols)))
    )
    cells = [
        struct(
            lit(level).alias(target),
            col(name).alias("observed"),
            (
                col("rows").cast("double") * col(f"{name}_total") / col("rows_total")
            ).alias("expected"),
        )
        for name, level in level_cols.items()
    ]
    return (
        with_group_totals(category_counts, ["rows", *level_cols], ["variable"])
        .select("variable", col("value").alias("category"), inline(array(*cells)))
        .filter(col("expected") > 0)
    )


def chi_square(
    df: DataFrame, variables: Sequence[str], target: str, levels: Sequence[str]
) -> DataFrame:
    """Compute Pearson's chi-square test of independence and Cramer's V for each column with non-null values.

    Yates's correction is applied to the test statistic at one degree of freedom, but never to Cramer's V.
    """
    abs_residual = F.abs(col("observed") - col("expected"))
    table_stats = (
        crosstabs(df, variables, target, levels)
        .groupBy("variable")
        .agg(
            F.sum("observed").alias("n"),
            count("*").alias("cells"),
            sum(F.max((col(target) == level).cast("int")) for level in levels).alias(
                "width"
            ),
            F.sum(F.pow(abs_residual, 2) / col("expected")).alias("plain"),
            F.sum(
                F.pow(greatest(abs_residual - 0.5, lit(0.0)), 2) / col("expected")
            ).alias("corrected"),
        )
    )
    n_levels = col("width")
    n_categories = (col("cells") / col("width")).cast("int")
    dof = col("dof")
    cramers_v = sqrt(col("plain") / col("n") / (least(n_levels, n_categories) - 1))
    return (
        table_stats.withColumn("dof", (n_categories - 1) * (n_levels - 1))
        .withColumn(
            "chi2",
            when(dof == 0, 0.0)
            .when(dof == 1, col("corrected"))
            .otherwise(col("plain")),
        )
        .select(
            "variable",
            "n",
            "dof",
            "chi2",
            chi_square_p(col("chi2"), dof).alias("p_value"),
            when(dof == 0, 0.0).otherwise(cramers_v).alias("cramers_v"),
        )
        .withColumn("significant", is_significant())
    )


def mann_whitney(
    df: DataFrame, variables: Sequence[str], target: str, a: str, b: str
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test on each numeric column between target levels `a` and `b`, with both medians.

    `u` counts the pairs where the `a` value is greater, with ties counting as half. It is derived from cumulative
    counts of distinct values, avoiding pairwise row comparisons. The p-value uses the normal approximation with tie
    and continuity corrections.
    """
    values = melt_numeric(
        df.filter(col(target).isin(a, b)), variables, [(col(target) == a).alias("in_a")]
    )
    counts = (
        with_slice_id(values, "value")
        .groupBy("variable", SLICE, "value")
        .agg(count_if("in_a").alias("a"), count_if(~col("in_a")).alias("b"))
    )
    cumulative_counts = with_running_totals(counts, ["a", "b"], "value", ["variable"])
    # Cast summed counts to double because their products overflow 64-bit integers on large tables. Computing the
    # variance from squared mid-ranks is equivalent to the usual tie correction but avoids catastrophic cancellation.
    tie_count = (col("a") + col("b")).cast("double")
    centred_rank = (
        col("a_so_far")
        + col("b_so_far")
        - (tie_count + col("a_total") + col("b_total")) / 2
    )
    test_stats = (
        add_placeholder_rows(cumulative_counts, "variable", variables)
        .groupBy("variable")
        .agg(
            sum_or_zero("a").alias("n_a"),
            sum_or_zero("b").alias("n_b"),
            quantile(0.5, "a").alias("median_a"),
            quantile(0.5, "b").alias("median_b"),
            sum_or_zero(col("a") * (col("b_so_far") - col("b") / 2)).alias("u"),
            F.sum(tie_count * centred_rank * centred_rank).alias("rank_squares"),
        )
    )
    n_pairs = col("n_a").cast("double") * col("n_b")
    n = col("n_a").cast("double") + col("n_b")
    variance = n_pairs * try_divide("rank_squares", n * (n - 1))
    return (
        test_stats.withColumn(
            "z", try_divide(F.abs(col("u") - n_pairs / 2) - 0.5, sqrt(variance))
        )
        .withColumn("p_value", normal_two_sided_p(col("z")))
        .withColumn("significant", is_significant())
        .drop("rank_squares", "z")
    )
