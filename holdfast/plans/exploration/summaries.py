"""Summary statistics and churn rates for customers with a known outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from holdfast.functions.customers import has_churned, has_joined, has_valid_charge
from holdfast.functions.nulls import number
from holdfast.operators import distribution, frequencies
from holdfast.operators.cohorts import build_analysis_cohort, filter_known_outcomes
from holdfast.schema import NUMERIC_COLUMNS, NUMERIC_FEATURES, STATUSES
from holdfast.sources.inputs import read_customers

SUMMARY_COLUMNS = (*NUMERIC_FEATURES, "total_charges", "total_revenue")
BOX_PLOT_COLUMNS = ("monthly_charge", "age", "number_of_referrals")
SEGMENT_COLUMNS = ("contract", "internet_service", "value_deal", "payment_method")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of the main numeric columns."""
    return distribution.describe(
        filter_known_outcomes(read_customers(spark, data_dir)), SUMMARY_COLUMNS
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and 95th percentiles of all numeric columns per status, without a sort."""
    customers = read_customers(spark, data_dir).filter(
        col("customer_status").isin(*STATUSES)
    )
    return distribution.approx_quantiles(
        customers, NUMERIC_COLUMNS, "customer_status", (25, 50, 75, 95)
    )


def box_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of monthly charge, age and referrals for retained and churned customers."""
    return distribution.box_stats(
        build_analysis_cohort(read_customers(spark, data_dir)),
        BOX_PLOT_COLUMNS,
        "customer_status",
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and churn rate per contract, internet service, deal and payment method, ranked by rate."""
    rates = frequencies.event_rates(
        filter_known_outcomes(read_customers(spark, data_dir)),
        SEGMENT_COLUMNS,
        has_churned(),
    )
    return rates.withColumnsRenamed({"n_events": "n_churned", "rate": "churn_rate"})


def low_exposure_check(
    spark: SparkSession, data_dir: str, *, column: str = "total_charges"
) -> DataFrame:
    """Compute the churn rate for known outcomes where `column` is at or below the 95th percentile of new customers.

    These are mostly customers who churned early. A model trained on the total would therefore predict churn for every
    new customer, which is why the cumulative columns are excluded from the features.
    """
    customers = read_customers(spark, data_dir).filter(has_valid_charge())
    cutoff = lit(
        distribution.exact_quantile(customers.filter(has_joined()), [column], 0.95)[
            column
        ]
    ).cast("double")
    is_low = number(column) <= cutoff
    n_known, n_low = count("*"), count_if(is_low)
    return filter_known_outcomes(customers).agg(
        cutoff.alias("cutoff"),
        n_known.alias("n_known"),
        n_low.alias("n_low"),
        try_divide(n_low, n_known).alias("low_share"),
        try_divide(count_if(is_low & has_churned()), n_low).alias("churn_rate_low"),
        try_divide(count_if(has_churned()), n_known).alias("churn_rate_overall"),
    )
