"""Jobs that monitor saved models against the current extract to detect when retraining is needed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, map_from_arrays

from holdfast.functions.customers import has_joined
from holdfast.functions.nulls import number
from holdfast.learning.scorecard import Scorecard, load_latest_scorecard
from holdfast.operators import evaluation
from holdfast.operators.checks import AcceptedValues, offending_values
from holdfast.operators.cohorts import prepare_labelled_data, prepare_scoring_data
from holdfast.operators.ordering import get_latest_per_key
from holdfast.operators.scoring import score_new_customers
from holdfast.schema import TEXT_FEATURES
from holdfast.sources.inputs import read_customers, read_saved_models, read_scores
from holdfast.sources.scratch import materialize_parquet


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model version against known outcomes at its own threshold."""
    model_rows = read_saved_models(spark, data_dir).collect()
    scorecards = {str(row.model_version): Scorecard.from_row(row) for row in model_rows}
    thresholds = map_from_arrays(
        lit(list(scorecards)),
        lit([scorecard.threshold for scorecard in scorecards.values()]),
    )
    labelled = prepare_labelled_data(
        prepare_scoring_data(read_customers(spark, data_dir))
    )
    scored_dfs = [
        labelled.select(
            lit(version).alias("model_name"),
            "churn_flag",
            scorecard.score().alias("score"),
        )
        for version, scorecard in scorecards.items()
    ]
    cumulative_counts = evaluation.cumulative_counts_by_score(
        materialize_parquet(reduce(DataFrame.union, scored_dfs))
    )
    return evaluation.metrics_at_threshold(
        cumulative_counts, thresholds[col("model_name")]
    ).select(
        col("model_name").cast("bigint").alias("model_version"),
        "threshold",
        *evaluation.METRICS
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories among new customers that the deployed model has no coefficient for and silently ignores."""
    known_categories = load_latest_scorecard(
        read_saved_models(spark, data_dir)
    ).categories()
    new_customers = prepare_scoring_data(
        read_customers(spark, data_dir).filter(has_joined())
    )
    return offending_values(
        new_customers,
        [
            AcceptedValues(column, known_categories.get(column, ()))
            for column in TEXT_FEATURES
        ],
    )


def _get_tier_per_customer(scores: DataFrame, output_col: str) -> DataFrame:
    scored = scores.select(
        "customer_id",
        number("churn_risk_score").alias("score"),
        col("risk_tier").alias(output_col),
    )
    return get_latest_per_key(
        scored.filter(isnotnull("score")), "customer_id", ["score", output_col]
    ).drop("score")


def risk_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per risk tier transition if the deployed model's scores replace the uploaded ones.

    A customer's tier comes from their highest-scoring row, with ties broken by the last tier in code point order.
    Uploaded tiers are used as is, even if stale or misspelt. The tier is null on the side that has no score for the
    customer.
    """
    scorecard = load_latest_scorecard(read_saved_models(spark, data_dir))
    deployed_scores = score_new_customers(
        read_customers(spark, data_dir), scorecard, "row_no"
    )
    return (
        _get_tier_per_customer(read_scores(spark, data_dir), "uploaded_tier")
        .join(
            _get_tier_per_customer(deployed_scores, "deployed_tier"),
            "customer_id",
            "full",
        )
        .groupBy("uploaded_tier", "deployed_tier")
        .agg(count("*").alias("n_customers"))
    )
