"""Business logic expressions over the customer columns. String comparisons are exact and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count_if,
    isnan,
    lit,
    timestamp_diff,
    try_divide,
    when,
)

from holdfast.schema import CHURNED, JOINED, KNOWN_OUTCOMES, STAYED


def has_joined() -> Column:
    return col("customer_status") == JOINED


def has_stayed() -> Column:
    return col("customer_status") == STAYED


def has_churned() -> Column:
    return col("customer_status") == CHURNED


def has_known_outcome() -> Column:
    return col("customer_status").isin(*KNOWN_OUTCOMES)


def has_negative_charge() -> Column:
    """Return whether the monthly charge is negative: null for a null charge, false for NaN."""
    return col("monthly_charge") < 0


def has_valid_charge() -> Column:
    return (col("monthly_charge") >= 0) & ~isnan("monthly_charge")


def churn_flag() -> Column:
    """Return 1 for Churned and 0 for any other status, including null."""
    return when(has_churned(), 1).otherwise(0)


def churn_rate() -> Column:
    """Return the aggregate churn rate among customers with a known outcome, or null if there are none."""
    return try_divide(count_if(has_churned()), count_if(has_known_outcome()))


def changed_at_micros() -> Column:
    """Return an update's `changed_at` as microseconds since the epoch, independent of time zone."""
    return timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), col("changed_at")
    )
