"""Map churn scores to the risk tiers and prediction flags used by the retention team."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

# Tiers in ascending order, the fixed cutoff for the top tier, and the operating threshold of the uploaded score file.
LOW, MEDIUM, HIGH = RISK_TIERS = ("Low", "Medium", "High")
HIGH_RISK_CUTOFF = 0.60
PUBLISHED_THRESHOLD = 0.255


def risk_tier(score: Column, threshold: float) -> Column:
    """Return High if score >= HIGH_RISK_CUTOFF, else Medium if score >= threshold, else Low; null for null or NaN."""
    return (
        when(isnan(score), None)
        .when(score >= HIGH_RISK_CUTOFF, HIGH)
        .when(score >= threshold, MEDIUM)
        .when(score < threshold, LOW)
    )


def predicted_churn(score: Column, threshold: float) -> Column:
    """Return 1 if the score is at or above the operating threshold, and 0 if it is lower, null or NaN."""
    return when((score >= threshold) & ~isnan(score), 1).otherwise(0)
