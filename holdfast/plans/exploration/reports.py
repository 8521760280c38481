"""End-to-end exploration reports. Each writes its tables to the workspace and returns one row per variable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from holdfast.functions.nulls import sum_or_zero
from holdfast.operators import association, missingness
from holdfast.operators.cohorts import build_analysis_cohort, filter_known_outcomes
from holdfast.operators.reshape import add_placeholder_rows
from holdfast.plans.exploration import profile, statistics, summaries
from holdfast.plans.missing_data import extract
from holdfast.schema import CUMULATIVE_COLUMNS, INTERNET_COLUMNS, KNOWN_OUTCOMES
from holdfast.sources.inputs import read_customers
from holdfast.sources.workspace import Workspace


def exploratory_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the summary tables under `exploration`, and rank the variables by strength of association with churn.

    Numeric variables are measured by their correlation with the churn flag, categorical ones by Cramer's V.
    """
    known_outcomes = filter_known_outcomes(read_customers(spark, data_dir)).drop(
        "row_no"
    )
    cohort = build_analysis_cohort(known_outcomes)
    datasets = Workspace(spark, output_dir).replace_datasets(
        "exploration",
        {
            "box_stats": lambda: summaries.box_stats_by_status(spark, data_dir),
            "numeric_summary": lambda: summaries.describe_numeric(spark, data_dir),
            "correlation_matrix": lambda: statistics.correlation_matrix(
                spark, data_dir
            ),
            "cramers_v": lambda: association.chi_square(
                cohort, statistics.CROSSTAB_COLUMNS, "customer_status", KNOWN_OUTCOMES
            ).select("variable", "n", "cramers_v"),
            "churn_by_segment": lambda: summaries.churn_rate_by_segment(
                spark, data_dir
            ),
            "negative_charges": lambda: profile.negative_charge_profile(
                spark, data_dir
            ),
            "missing_counts": lambda: missingness.variable_summary(known_outcomes),
            "missing_patterns": lambda: missingness.count_missing_patterns(
                known_outcomes, INTERNET_COLUMNS
            ),
            "internet_gaps": lambda: extract.structural_missing_check(spark, data_dir),
        },
    )
    numeric = (
        datasets["correlation_matrix"]
        .filter(
            (col("variable_a") != "churn_flag") & (col("variable_b") == "churn_flag")
        )
        .select("variable_a", lit("numeric"), "n", "correlation")
    )
    categorical = (
        add_placeholder_rows(
            datasets["cramers_v"], "variable", statistics.CROSSTAB_COLUMNS
        )
        .groupBy("variable")
        .agg(lit("categorical"), sum_or_zero("n"), F.max("cramers_v"))
    )
    # The window has only one row per variable. Round so that floating-point summation order cannot break ties.
    rank_window = Window.partitionBy("kind").orderBy(
        F.round(F.abs("association"), 9).desc_nulls_last(), "variable"
    )
    variables = numeric.union(categorical).toDF("variable", "kind", "n", "association")
    return variables.withColumn("rank", row_number().over(rank_window))


def statistical_screening(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the test results under `screening`, and return each variable's p-value and model exclusion flag."""
    datasets = Workspace(spark, output_dir).replace_datasets(
        "screening",
        {
            "chi_square": lambda: statistics.chi_square_tests(spark, data_dir).orderBy(
                desc("cramers_v"), "variable"
            ),
            "mann_whitney": lambda: statistics.mann_whitney_tests(
                spark, data_dir
            ).orderBy("p_value", "variable"),
            "low_exposure": lambda: summaries.low_exposure_check(spark, data_dir),
        },
    )
    categorical = (
        add_placeholder_rows(
            datasets["chi_square"], "variable", statistics.CHI_SQUARE_COLUMNS
        )
        .groupBy("variable")
        .agg(lit("chi_square"), sum_or_zero("n"), coalesce(F.max("p_value"), lit(1.0)))
    )
    numeric = datasets["mann_whitney"].select(
        "variable", lit("mann_whitney"), col("n_churned") + col("n_stayed"), "p_value"
    )
    return (
        categorical.union(numeric)
        .toDF("variable", "test", "n", "p_value")
        .withColumn("significant", association.is_significant())
        .withColumn("excluded_from_model", col("variable").isin(*CUMULATIVE_COLUMNS))
    )
