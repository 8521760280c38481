"""Feature encoding and scaling for new customers, fitted on customers with a known outcome."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.customers import has_joined, has_known_outcome
from holdfast.learning.encoding import encode_long, feature_scaling, vocabulary_table
from holdfast.operators.cohorts import filter_known_outcomes, prepare_scoring_data
from holdfast.sources.inputs import read_customers


def one_hot_encode_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new customers in long format. Categories unseen in the labeled data produce no row."""
    customers_df = prepare_scoring_data(read_customers(spark, data_dir))
    return encode_long(
        customers_df.filter(has_joined()),
        vocabulary_table(filter_known_outcomes(customers_df)),
        "row_no",
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean and scale in the labeled data, and the mean z-score of new customers."""
    customers_df = prepare_scoring_data(read_customers(spark, data_dir)).filter(
        has_known_outcome() | has_joined()
    )
    return feature_scaling(customers_df, has_known_outcome()).withColumnRenamed(
        "other_mean_z", "joined_mean_z"
    )
