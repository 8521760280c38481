"""Evaluation of published scores against actual customer outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from holdfast.functions.customers import (
    churn_rate,
    has_churned,
    has_joined,
    has_known_outcome,
    has_stayed,
)
from holdfast.functions.nulls import number
from holdfast.functions.risk import PUBLISHED_THRESHOLD, RISK_TIERS, risk_tier
from holdfast.operators.ordering import get_latest_per_key
from holdfast.sources.inputs import read_customers, read_scores, read_table


def _get_latest_status(df: DataFrame, *version_cols: str) -> DataFrame:
    return get_latest_per_key(
        df.select("customer_id", "customer_status", *version_cols),
        "customer_id",
        version_cols,
    )


def published_score_outcomes(
    spark: SparkSession, data_dir: str, *, threshold: float = PUBLISHED_THRESHOLD
) -> DataFrame:
    """Count scored new customers who have since stayed or churned, or are still pending, per risk tier and for 'All'.

    Each customer is counted once, in the tier of their highest score, with the outcome from their latest update. The
    mean score and the churn rate both use only known outcomes, so they agree if the scores are well calibrated.
    """
    scores = (
        read_scores(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.max(number("churn_risk_score")).alias("score"))
    )
    new_customers = _get_latest_status(
        read_customers(spark, data_dir), "row_no"
    ).filter(has_joined())
    outcomes = _get_latest_status(
        read_table(spark, data_dir, "customer_updates"), "changed_at", "update_id"
    )
    scored_outcomes = (
        scores.dropna()
        .join(new_customers, "customer_id", "left_semi")
        .join(outcomes, "customer_id", "left")
    )

    tiers = explode(array(risk_tier(col("score"), threshold), lit("All")))
    counts = {
        "n_scored": count("*"),
        "n_pending": count("*") - count_if(has_known_outcome()),
        "n_stayed": count_if(has_stayed()),
        "n_churned": count_if(has_churned()),
    }
    metrics = counts | {
        "mean_score": avg(when(has_known_outcome(), col("score"))),
        "churn_rate": churn_rate(),
    }
    metrics_struct = struct(
        *[metric.alias(name) for name, metric in metrics.items()]
    ).alias("figures")
    by_tier = (
        scored_outcomes.withColumn("risk_tier", tiers)
        .groupBy("risk_tier")
        .agg(metrics_struct)
    )
    # Collect the four rows into one map, so that empty tiers can be looked up and every tier can access the total.
    tier_map_df = by_tier.agg(
        map_from_entries(collect_list(struct("risk_tier", "figures"))).alias("tiers")
    )
    tier_metrics, overall_metrics = (
        try_element_at("tiers", tier) for tier in (col("risk_tier"), lit("All"))
    )
    return tier_map_df.withColumn(
        "risk_tier", explode(lit([*reversed(RISK_TIERS), "All"]))
    ).select(
        "risk_tier",
        *[
            (
                zeroifnull(tier_metrics[name]) if name in counts else tier_metrics[name]
            ).alias(name)
            for name in metrics
        ],
        try_divide(zeroifnull(tier_metrics.n_churned), overall_metrics.n_churned).alias(
            "share_of_churners"
        ),
    )
