"""Measures of association with churn. All use customers with a known outcome and a valid monthly charge."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.customers import churn_flag
from holdfast.operators import association
from holdfast.operators.cohorts import build_analysis_cohort
from holdfast.schema import (
    CHURNED,
    KNOWN_OUTCOMES,
    NUMERIC_COLUMNS,
    STAYED,
    TEXT_FEATURES,
)
from holdfast.sources.inputs import read_customers

# Categorical columns that get a contingency table, and the subset that is also tested for significance.
CROSSTAB_COLUMNS = tuple(
    name for name in TEXT_FEATURES if name not in ("state", "phone_service")
)
CHI_SQUARE_COLUMNS = tuple(
    name for name in CROSSTAB_COLUMNS if name != "multiple_lines"
)


def _read_analysis_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_analysis_cohort(read_customers(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for all numeric columns and the churn flag."""
    cohort = _read_analysis_base(spark, data_dir).withColumn("churn_flag", churn_flag())
    return association.correlation_matrix(cohort, [*NUMERIC_COLUMNS, "churn_flag"])


def churn_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical column by status, with observed counts and those expected under independence."""
    return association.crosstabs(
        _read_analysis_base(spark, data_dir),
        CROSSTAB_COLUMNS,
        "customer_status",
        KNOWN_OUTCOMES,
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test and compute Cramer's V for each categorical column against churn."""
    return association.chi_square(
        _read_analysis_base(spark, data_dir),
        CHI_SQUARE_COLUMNS,
        "customer_status",
        KNOWN_OUTCOMES,
    )


def mann_whitney_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test of churned versus retained customers per numeric column, and report both medians."""
    results = association.mann_whitney(
        _read_analysis_base(spark, data_dir),
        NUMERIC_COLUMNS,
        "customer_status",
        CHURNED,
        STAYED,
    )
    return results.withColumnsRenamed(
        {
            "n_a": "n_churned",
            "n_b": "n_stayed",
            "median_a": "median_churned",
            "median_b": "median_stayed",
        }
    )
