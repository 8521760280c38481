"""Data profiling for a customer extract: shape, categorical values and negative charges."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    rint,
    struct,
    when,
)

from holdfast.functions.customers import (
    has_churned,
    has_joined,
    has_known_outcome,
    has_negative_charge,
    has_stayed,
)
from holdfast.functions.nulls import is_missing, number, percent, percent_or_zero
from holdfast.operators import frequencies
from holdfast.operators.reshape import get_fields, aggregate_to_rows
from holdfast.schema import CATEGORICAL_COLUMNS, CUSTOMER_COLUMNS
from holdfast.sources.inputs import read_customers
from holdfast.sources.workspace import Workspace


def preview(customers: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first rows. Their row numbers are collected up front so the full-width scan can skip other rows."""
    first_rows = customers.select("row_no").orderBy("row_no").take(num_rows)
    return (
        customers.filter(col("row_no").isin([row.row_no for row in first_rows]))
        .orderBy("row_no")
        .limit(num_rows)
    )


def profile_extract(customers: DataFrame) -> DataFrame:
    """Return profile counts `n` by `section` and `item`. Status rows also include their percentage as `pct`."""
    fields = get_fields(customers, CUSTOMER_COLUMNS)
    type_counts = Counter(field.dataType.simpleString() for field in fields)
    counts = [
        ("shape", "rows", F.count("*")),
        ("shape", "columns", lit(len(fields))),
        *[("type", dtype, lit(count)) for dtype, count in type_counts.items()],
        *[("missing", field.name, count_if(is_missing(field))) for field in fields],
        ("base", "modelable", count_if(has_known_outcome())),
        ("base", "scoring", count_if(has_joined())),
    ]
    items = [
        struct(
            lit(section).alias("section"),
            lit(item).alias("item"),
            n.cast("bigint").alias("n"),
        )
        for section, item, n in counts
    ]
    overview = (
        customers.agg(array(*items).alias("items"))
        .select(inline("items"))
        .filter((col("section") != "missing") | (col("n") > 0))
    )
    status_counts = frequencies.value_counts(customers, "customer_status").select(
        lit("status").alias("section"), col("customer_status").alias("item"), "n", "pct"
    )
    duplicate_counts = frequencies.count_duplicates(customers, "customer_id").select(
        lit("duplicates").alias("section"), lit("customer_id").alias("item"), "n"
    )
    return overview.union(duplicate_counts).unionByName(
        status_counts, allowMissingColumns=True
    )


def profile_charge_signs(customers: DataFrame) -> DataFrame:
    """Compare negative charges with all others. Real discounts would have cents; data entry errors mostly do not."""
    charge = number("monthly_charge")
    is_negative = coalesce(has_negative_charge(), lit(False))

    def build_aggs(condition: Column) -> list[Column]:
        value = when(condition, charge)
        return [
            count_if(condition).alias("n_rows"),
            percent_or_zero(count_if(condition), F.count("*")).alias("pct_rows"),
            F.count(value).alias("n_values"),
            percent(count_if(value == rint(value)), F.count(value)).alias("pct_whole"),
            F.min(value).alias("min_charge"),
            F.max(value).alias("max_charge"),
        ]

    return aggregate_to_rows(
        customers,
        "side",
        {"negative": build_aggs(is_negative), "non_negative": build_aggs(~is_negative)},
    )


def profile_customer_extract(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile shape, types, missing values, statuses, modelling cohorts and duplicate IDs; write a ten-row preview."""
    customers = read_customers(spark, data_dir)
    Workspace(spark, output_dir).replace_dataset("extract_preview", preview(customers))
    return profile_extract(customers)


def category_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = ("gender", "contract", "state"),
) -> DataFrame:
    """Compute the distribution of customers for each variable (gender, contract and state by default)."""
    return frequencies.value_shares(read_customers(spark, data_dir), variables)


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each categorical column, to inspect the domains before filtering or encoding."""
    return frequencies.distinct_value_counts(
        read_customers(spark, data_dir), CATEGORICAL_COLUMNS
    )


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count, revenue and revenue share per status, to quantify the value of churned customers."""
    shares = frequencies.amount_shares(
        read_customers(spark, data_dir), "customer_status", "total_revenue"
    )
    return shares.toDF(
        "customer_status", "total_count", "total_revenue", "revenue_percentage"
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row of per-column null counts to guide cleaning rules. NaN is not counted as null."""
    counts = [
        count_if(isnull(name)).alias(f"{name}_null_count") for name in CUSTOMER_COLUMNS
    ]
    return read_customers(spark, data_dir).agg(*counts)


def negative_charge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how common negative monthly charges are, and their share of whole numbers compared with other charges."""
    return profile_charge_signs(read_customers(spark, data_dir))


def negative_charge_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by status and deal for each negative monthly charge, to check whether either explains it."""
    return (
        read_customers(spark, data_dir)
        .filter(has_negative_charge())
        .groupBy("monthly_charge")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(has_stayed()).alias("n_stayed"),
            count_if(has_churned()).alias("n_churned"),
            count_if(has_joined()).alias("n_joined"),
            F.count("value_deal").alias("n_with_deal"),
        )
    )
