"""Customer cohorts for analysis and modelling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from holdfast.functions.customers import (
    churn_flag,
    has_known_outcome,
    has_negative_charge,
    has_valid_charge,
)
from holdfast.schema import FEATURE_COLUMNS, NUMERIC_FEATURES, STRUCTURAL_FILL_VALUES


def filter_known_outcomes(customers: DataFrame) -> DataFrame:
    """Keep customers who stayed or churned. New customers are excluded because they have no outcome yet."""
    return customers.filter(has_known_outcome())


def drop_negative_charges(customers: DataFrame) -> DataFrame:
    """Drop rows with a negative monthly charge, which is a data entry error. Rows with a null charge are kept."""
    return customers.filter(~coalesce(has_negative_charge(), lit(False)))


def fill_structural_nulls(customers: DataFrame) -> DataFrame:
    """Fill nulls that mean "not applicable". The fill values are constants, so this may precede a train/test split."""
    return customers.fillna(STRUCTURAL_FILL_VALUES)


def build_analysis_cohort(customers: DataFrame) -> DataFrame:
    """Return the cohort for statistical analysis: known outcomes with a valid charge and structural nulls filled."""
    return fill_structural_nulls(
        filter_known_outcomes(customers).filter(has_valid_charge())
    )


def prepare_scoring_data(customers: DataFrame) -> DataFrame:
    """Keep rows with a valid charge and no missing numeric features, and fill structural nulls for scoring."""
    return fill_structural_nulls(
        customers.filter(has_valid_charge()).dropna(subset=list(NUMERIC_FEATURES))
    )


def prepare_labelled_data(customers: DataFrame) -> DataFrame:
    """Return known outcomes with only `row_no`, the feature columns and `churn_flag`, to prevent target leakage."""
    return filter_known_outcomes(customers).select(
        "row_no", *FEATURE_COLUMNS, churn_flag().alias("churn_flag")
    )
