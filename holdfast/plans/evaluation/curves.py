"""Evaluation metrics and curves for each candidate model in the `holdout_scores` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators import evaluation
from holdfast.sources.inputs import read_holdout


def _read_score_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cumulative_counts_by_score(read_holdout(spark, data_dir))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, treating scores above 0.5 as positive."""
    return evaluation.confusion_matrix(
        evaluation.metrics_above_cutoff(read_holdout(spark, data_dir))
    )


def roc_auc_and_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision, with the churn rate as the random baseline."""
    return evaluation.ranking_quality(_read_score_steps(spark, data_dir))


def approx_roc_auc(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Approximate each model's ROC AUC within `tolerance`, for test sets too large to rank."""
    return evaluation.approx_roc_auc(read_holdout(spark, data_dir), tolerance)


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant points."""
    return evaluation.roc_curve(_read_score_steps(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every possible threshold."""
    return evaluation.precision_recall_curve(_read_score_steps(spark, data_dir))


def choose_operating_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    min_precision: float = evaluation.MIN_PRECISION
) -> DataFrame:
    """Select the threshold that maximizes each model's recall subject to `min_precision`."""
    return evaluation.operating_points(
        _read_score_steps(spark, data_dir), min_precision
    ).select(
        "model_name",
        "threshold",
        "is_fallback",
        (col("true_positives") + col("false_positives")).alias("n_flagged"),
        "precision",
        "recall",
    )


def score_band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed churn per score band to check each model's calibration."""
    return evaluation.calibration(read_holdout(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains: the churners captured in the top 10% of scores, top 20% and so on."""
    return evaluation.cumulative_gains(
        _read_score_steps(spark, data_dir), parts=10
    ).withColumnRenamed("part", "decile")
