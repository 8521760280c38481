"""Historical churn metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    try_divide,
    when,
)

from holdfast.functions.customers import has_churned, has_joined, has_known_outcome
from holdfast.functions.nulls import number, percent, sum_or_zero
from holdfast.operators.layers import to_gold, to_silver
from holdfast.operators.ordering import with_row_number, with_group_totals
from holdfast.operators.reshape import explode_dimensions, melt_text
from holdfast.schema import SERVICE_COLUMNS
from holdfast.sources.inputs import read_customers

SLICERS = (
    "gender",
    "state",
    "contract",
    "payment_method",
    "internet_type",
    "monthly_charge_range",
)


def _read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold layer with status flags, so the status is compared once per row instead of once per slicer."""
    gold = to_gold(to_silver(read_customers(spark, data_dir)))
    return gold.withColumns(
        {"joined": has_joined(), "churned": has_churned(), "known": has_known_outcome()}
    )


def churn_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, new and churned customers, churn rate and lost revenue, overall and per slicer value."""
    gold = _read_gold(spark, data_dir).withColumn(
        "lost", when(col("churned"), number("total_revenue"))
    )
    return (
        explode_dimensions(gold, SLICERS, ["joined", "churned", "known", "lost"])
        .groupBy("dimension", "value")
        .agg(
            count("*").alias("n_customers"),
            count_if("joined").alias("n_joined"),
            count_if("churned").alias("n_churned"),
            try_divide(count_if("churned"), count_if("known")).alias("churn_rate"),
            sum_or_zero("lost").alias("churned_revenue"),
        )
    )


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churned customers and their revenue by churn reason, ranked within each category.

    Reasons are free text, so their cardinality within a category can approach its number of churned customers.
    """
    reasons = (
        _read_gold(spark, data_dir)
        .filter("churned")
        .groupBy("churn_category", "churn_reason")
        .agg(
            count("*").alias("n_customers"),
            sum_or_zero(number("total_revenue")).alias("revenue"),
        )
    )
    most_common_first = [desc("n_customers"), asc_nulls_last("churn_reason")]
    return with_row_number(
        reasons, most_common_first, ["churn_category"], "rank", totals=["n_customers"]
    ).select(
        "churn_category",
        "churn_reason",
        "n_customers",
        percent("n_customers", "n_customers_total").alias("pct_of_category"),
        "revenue",
        col("rank").cast("int"),
    )


def service_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and churn rates for customers with and without each service."""
    service_counts = (
        melt_text(_read_gold(spark, data_dir), SERVICE_COLUMNS, ["churned", "known"])
        .filter(col("value").isNotNull())
        .groupBy(col("variable").alias("attribute"), "value")
        .agg(
            count("*").alias("n_customers"),
            count_if("churned").alias("n_churned"),
            count_if("known").alias("n_known"),
        )
    )
    return with_group_totals(service_counts, ["n_customers"], ["attribute"]).select(
        "attribute",
        "value",
        "n_customers",
        percent("n_customers", "n_customers_total").alias("pct_of_attribute"),
        "n_churned",
        try_divide("n_churned", "n_known").alias("churn_rate"),
    )
