"""Missing-value summaries and structural missingness checks for the customer extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.customers import has_churned
from holdfast.operators import missingness
from holdfast.operators.cohorts import filter_known_outcomes
from holdfast.schema import CUSTOMER_COLUMNS, FEATURE_COLUMNS, INTERNET_COLUMNS
from holdfast.sources.inputs import read_customers, create_small_df
from holdfast.sources.workspace import Workspace


def missing_variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of missing values in each customer column."""
    return missingness.variable_summary(
        read_customers(spark, data_dir), CUSTOMER_COLUMNS
    )


def missing_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of missing values in each customer row."""
    return missingness.case_summary(
        read_customers(spark, data_dir), "row_no", CUSTOMER_COLUMNS
    )


def missing_variable_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer columns by missing count to reveal columns that are missing together."""
    return missingness.variable_table(read_customers(spark, data_dir), CUSTOMER_COLUMNS)


def missing_case_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of missing values per customer row, including empty bins."""
    return missingness.case_histogram(read_customers(spark, data_dir), CUSTOMER_COLUMNS)


def missing_runs_by_state(
    spark: SparkSession, data_dir: str, *, variable: str = "value_deal"
) -> DataFrame:
    """Summarize consecutive missing values of `variable` per state: the number of runs and the longest run."""
    runs = missingness.summarize_runs(
        read_customers(spark, data_dir), variable, "row_no", by=["state"]
    )
    return runs.withColumnRenamed("longest_starts_at", "longest_first_row_no")


def sort_variables_by_missingness(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    ascending: bool = False
) -> DataFrame:
    """Write known outcomes with columns sorted by missing count (descending by default), and return that order."""
    known_outcomes = filter_known_outcomes(read_customers(spark, data_dir)).select(
        *CUSTOMER_COLUMNS
    )
    missing_counts = missingness.rank_variables_by_missing_count(
        known_outcomes, ascending
    )
    saved_df = Workspace(spark, output_dir).replace_dataset(
        "customers_by_missingness", known_outcomes.select(*missing_counts)
    )
    column_order = [
        (position, name, missing_counts[name])
        for position, name in enumerate(saved_df.columns, start=1)
    ]
    return create_small_df(
        spark, column_order, "position int, variable string, n_missing bigint"
    )


def missing_patterns(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    variables: Sequence[str] = INTERNET_COLUMNS
) -> DataFrame:
    """Write and return the missingness patterns of `variables` for known outcomes; also write per-column totals."""
    patterns = missingness.count_missing_patterns(
        filter_known_outcomes(read_customers(spark, data_dir)), variables
    )
    workspace = Workspace(spark, output_dir)
    saved_patterns = workspace.replace_dataset(
        "missing_patterns/combinations", patterns
    )
    workspace.replace_dataset(
        "missing_patterns/totals",
        missingness.count_missing_from_patterns(saved_patterns),
    )
    return saved_patterns


def missing_matrix_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the missingness matrix for known outcomes, sorted by internet service to group structural missingness."""
    known_outcomes = filter_known_outcomes(read_customers(spark, data_dir))
    return missingness.build_sorted_missing_matrix(
        known_outcomes, "internet_service", "row_no", CUSTOMER_COLUMNS
    )


def structural_missing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether having no internet service explains all missing internet column values for known outcomes."""
    known_outcomes = filter_known_outcomes(read_customers(spark, data_dir))
    return missingness.check_structural_missingness(
        known_outcomes, INTERNET_COLUMNS, "internet_service"
    ).withColumnsRenamed(
        {
            "n_missing_without": "n_missing_without_internet",
            "n_missing_with": "n_missing_with_internet",
            "explained": "explained_by_no_internet",
        }
    )


def churn_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn with each feature missing and present. If rates differ, dropping incomplete rows biases a model."""
    known_outcomes = filter_known_outcomes(read_customers(spark, data_dir))
    rates = missingness.compute_rates_by_missingness(
        known_outcomes, FEATURE_COLUMNS, has_churned()
    )
    return rates.withColumnsRenamed(
        {"rate_missing": "churn_rate_missing", "rate_present": "churn_rate_present"}
    )
