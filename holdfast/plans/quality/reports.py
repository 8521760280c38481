"""Data quality reports and drill-downs into failed checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from holdfast.functions import risk
from holdfast.functions.nulls import number
from holdfast.operators.checks import (
    KnownIn,
    QualityReport,
    offending_values,
    run_checks,
)
from holdfast.operators.layers import to_silver
from holdfast.plans.quality import suites
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.sources.inputs import read_customers, read_scores
from holdfast.sources.scratch import materialize_parquet


def check_customers(bronze_df: DataFrame) -> QualityReport:
    """Run the silver layer checks. The report's `has_errors` is true if an error-level check failed."""
    report = run_checks(to_silver(bronze_df), suites.customer_checks())
    report.log_findings("customers")
    return report


def check_scores(
    scores_df: DataFrame, customers_df: DataFrame, threshold: float
) -> QualityReport:
    """Run the score file checks. The report's `has_errors` is true if any check failed."""
    report = run_checks(
        scores_df,
        [*suites.score_checks(threshold), KnownIn("customer_id", customers_df)],
    )
    report.log_findings("scores")
    return report


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing row count and status of each silver layer check."""
    return check_customers(read_customers(spark, data_dir)).to_frame(spark)


def ml_quality_report(
    spark: SparkSession, data_dir: str, *, threshold: float = risk.PUBLISHED_THRESHOLD
) -> DataFrame:
    """Return the failing row count and status of each pre-publication check on the uploaded scores."""
    return check_scores(
        read_scores(spark, data_dir), read_customers(spark, data_dir), threshold
    ).to_frame(spark)


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer IDs. One version means exact duplicates; more mean conflicting records.

    Duplicate IDs are found by scanning only the ID column, and only their records are compared. Grouping by the
    full record distributes the versions of a hot key across all tasks.
    """
    customers_df = read_customers(spark, data_dir)
    duplicate_ids_df = materialize_parquet(
        customers_df.groupBy("customer_id")
        .count()
        .filter(col("count") > 1)
        .select("customer_id")
    )
    versions_df = (
        customers_df.join(duplicate_ids_df, "customer_id", "left_semi")
        .groupBy(struct(*CUSTOMER_COLUMNS).alias("record"))
        .agg(
            count("*").alias("copies"),
            F.min("row_no").alias("first"),
            F.max("row_no").alias("last"),
        )
    )
    return versions_df.groupBy("record.customer_id").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("first").alias("first_row_no"),
        F.max("last").alias("last_row_no"),
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each status, category, tier and flag that is not an accepted value."""
    customer_violations_df = offending_values(
        read_customers(spark, data_dir), suites.customer_value_checks()
    )
    score_violations_df = offending_values(
        read_scores(spark, data_dir), suites.score_value_checks()
    )
    return customer_violations_df.select(
        lit("customer_data").alias("table_name"), "*"
    ).union(score_violations_df.select(lit("customer_scores"), "*"))


def orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored IDs with no matching customer record, which the at-risk table would silently drop."""
    scored_ids_df = (
        read_scores(spark, data_dir)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_rows"),
            F.max(number("churn_risk_score")).alias("max_score"),
        )
    )
    return KnownIn("customer_id", read_customers(spark, data_dir)).failing_keys(
        scored_ids_df
    )


def risk_tier_violations(
    spark: SparkSession, data_dir: str, *, threshold: float = risk.PUBLISHED_THRESHOLD
) -> DataFrame:
    """Return uploaded scores whose risk tier or churn flag contradicts the score, with the expected values."""
    score = col("churn_risk_score")
    return (
        read_scores(spark, data_dir)
        .filter(suites.contradicts_score(threshold))
        .withColumn("expected_tier", risk.risk_tier(score, threshold))
        .withColumn("expected_churn", risk.predicted_churn(score, threshold))
    )
