"""Classifier evaluation on predictions with `model_name`, `churn_flag` and `score`. Churners are the positive class.

Exact metrics derive from `cumulative_counts_by_score`, which returns one row per model and distinct score. Tied scores
are aggregated before the first shuffle, scores are not binned, and all models are evaluated in the same pass.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bround,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnan,
    lit,
    nullif,
    percentile_approx,
    sequence,
    split,
    struct,
    try_divide,
    when,
)

from holdfast.functions.bands import score_band
from holdfast.functions.nulls import ratio_or_zero, sum_or_zero
from holdfast.operators.ordering import SLICE, with_running_totals, with_slice_id
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import checkpoint_df, materialize_parquet

DEFAULT_CUTOFF = 0.5
MIN_PRECISION = 0.55
DASHBOARD_POINTS = 200

# The cells of a confusion matrix with their (actual, predicted) labels.
OUTCOME_LABELS = ("Stayed", "Churn")
CONFUSION_CELLS = {
    "true_negatives": ("Stayed", "Stayed"),
    "false_positives": ("Stayed", "Churn"),
    "false_negatives": ("Churn", "Stayed"),
    "true_positives": ("Churn", "Churn"),
}
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

_CLASSES = ("churners", "stayers")


def _valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a valid score and label, encoding the label as 0/1 `churners` and `stayers` columns."""
    label = col("churn_flag")
    valid_df = predictions.filter(
        label.isin(0, 1) & col("score").isNotNull() & ~isnan("score")
    )
    return valid_df.select(
        "model_name", "score", label.alias("churners"), (1 - label).alias("stayers")
    )


def cumulative_counts_by_score(predictions: DataFrame) -> DataFrame:
    """Count `churners` and `stayers` per model and distinct score, with running totals in descending score order."""
    sliced_df = with_slice_id(_valid_predictions(predictions), "score")
    counts = sliced_df.groupBy("model_name", SLICE, "score").agg(
        *[F.sum(name).alias(name) for name in _CLASSES]
    )
    return with_running_totals(
        counts, _CLASSES, "score", ["model_name"], descending=True, look_ahead=True
    )


def _predicted_positives() -> Column:
    return col("churners_so_far") + col("stayers_so_far")


def _precision() -> Column:
    return col("churners_so_far") / _predicted_positives()


def _roc_auc() -> Column:
    """Aggregate score counts into ROC AUC: the fraction of concordant churner/stayer pairs, counting ties as half."""
    concordant_pairs = F.sum(
        col("stayers") * (col("churners_so_far") - col("churners") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("churners").cast("double") * F.sum("stayers")
    )


def _confusion_counts(is_predicted_positive: Column) -> list[Column]:
    return [
        sum_or_zero(when(~is_predicted_positive, col("stayers"))).alias(
            "true_negatives"
        ),
        sum_or_zero(when(is_predicted_positive, col("stayers"))).alias(
            "false_positives"
        ),
        sum_or_zero(when(~is_predicted_positive, col("churners"))).alias(
            "false_negatives"
        ),
        sum_or_zero(when(is_predicted_positive, col("churners"))).alias(
            "true_positives"
        ),
    ]


def _with_metrics(confusion_counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return confusion_counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + tn + fp + fn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def metrics_above_cutoff(
    predictions: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per model, treating `score > cutoff` as positive."""
    return _with_metrics(
        _valid_predictions(predictions)
        .groupBy("model_name")
        .agg(*_confusion_counts(col("score") > cutoff))
    )


def metrics_at_threshold(score_counts: DataFrame, threshold: Column) -> DataFrame:
    """Compute confusion counts and all metrics per model, treating `score >= threshold` as positive."""
    by_model = score_counts.withColumn("threshold", threshold).groupBy(
        "model_name", "threshold"
    )
    return _with_metrics(
        by_model.agg(
            *_confusion_counts(col("score") >= col("threshold")),
            _roc_auc().alias("roc_auc"),
        )
    )


def confusion_matrix(metrics: DataFrame) -> DataFrame:
    """Unpivot the four confusion counts of each metrics row to long format, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(cell).alias("customers"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return metrics.select("model_name", inline(array(*cells)))


def compare_models(score_counts: DataFrame, tiebreak_order: Sequence[str]) -> DataFrame:
    """Return each model's confusion counts at the default cutoff, metrics rounded to three decimals and `is_winner`.

    False negatives are the costly error, so the model with the highest recall is selected. Ties are broken by
    `tiebreak_order`, then by name.
    """
    model_stats = score_counts.groupBy("model_name").agg(
        *_confusion_counts(col("score") > DEFAULT_CUTOFF), _roc_auc().alias("roc_auc")
    )
    rounded_metrics = [bround(name, 3).alias(name) for name in METRICS]
    metrics = checkpoint_df(
        _with_metrics(model_stats).select(
            "model_name", *CONFUSION_CELLS, *rounded_metrics
        )
    )
    tiebreak_rank = nullif(
        array_position(lit(list(tiebreak_order)), col("model_name")), lit(0)
    )
    best_model = (
        metrics.orderBy(desc("recall"), tiebreak_rank.asc_nulls_last(), "model_name")
        .select("model_name")
        .limit(1)
    )
    return metrics.withColumn("is_winner", col("model_name") == best_model.scalar())


def operating_points(
    score_counts: DataFrame, min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Return the `threshold` that maximizes each model's recall subject to `min_precision`, with its metrics.

    Scores at or above the threshold are predicted positive. Lowering the threshold never reduces recall, so the
    lowest score that meets `min_precision` is optimal. If none does, use the default cutoff and set `is_fallback`.
    """
    score = col("score")
    meets_min_precision = _precision() >= min_precision
    threshold = F.min(when(meets_min_precision, score))

    def count_predicted_positive(class_col: str) -> Column:
        count_at_threshold = F.max(
            when(meets_min_precision, col(f"{class_col}_so_far"))
        )
        return coalesce(
            count_at_threshold,
            sum_or_zero(when(score >= DEFAULT_CUTOFF, col(class_col))),
        )

    points = score_counts.groupBy("model_name").agg(
        coalesce(threshold, lit(DEFAULT_CUTOFF)).alias("threshold"),
        threshold.isNull().alias("is_fallback"),
        (sum_or_zero("stayers") - count_predicted_positive("stayers")).alias(
            "true_negatives"
        ),
        count_predicted_positive("stayers").alias("false_positives"),
        (sum_or_zero("churners") - count_predicted_positive("churners")).alias(
            "false_negatives"
        ),
        count_predicted_positive("churners").alias("true_positives"),
        _roc_auc().alias("roc_auc"),
    )
    return _with_metrics(points)


def ranking_quality(score_counts: DataFrame) -> DataFrame:
    """Compute each model's row count, `baseline` churn rate, exact ROC AUC and average precision.

    ROC AUC and average precision are null when only one class is present.
    """
    n_churners = F.sum("churners")
    n = F.sum("churners") + F.sum("stayers")
    average_precision = try_divide(F.sum(col("churners") * _precision()), n_churners)
    return score_counts.groupBy("model_name").agg(
        n.alias("n"),
        (n_churners / n).alias("baseline"),
        _roc_auc().alias("roc_auc"),
        when(n_churners < n, average_precision).alias("average_precision"),
    )


def _with_origin_step(score_counts: DataFrame) -> DataFrame:
    """Insert an origin row, with a null score and no predicted positives, before each model's highest score."""
    is_max_score = _predicted_positives() == col("churners") + col("stayers")
    is_origin = col("opens")
    exploded_df = score_counts.withColumn(
        "opens", explode(when(is_max_score, lit([True, False])).otherwise(lit([False])))
    )
    return exploded_df.withColumns(
        {
            "score": when(~is_origin, col("score")),
            "churners_so_far": when(is_origin, 0).otherwise(col("churners_so_far")),
            "stayers_so_far": when(is_origin, 0).otherwise(col("stayers_so_far")),
        }
    )


def precision_recall_curve(score_counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at every threshold for each model with at least one churner.

    Each curve includes a zero-recall endpoint with a null threshold.
    """
    true_positives = col("churners_so_far")
    n_churners = col("churners_total")
    return _with_origin_step(score_counts.filter(n_churners > 0)).select(
        "model_name",
        col("score").alias("threshold"),
        _predicted_positives().alias("n_flagged"),
        coalesce(try_divide(true_positives, _predicted_positives()), lit(1.0)).alias(
            "precision"
        ),
        (true_positives / n_churners).alias("recall"),
        (2 * true_positives / (_predicted_positives() + n_churners)).alias("f1"),
    )


def _numbered_roc_points(score_counts: DataFrame) -> DataFrame:
    """Return the `roc_curve` points, with each model's highest point number as `last_point`."""
    is_max_score = _predicted_positives() == col("churners") + col("stayers")
    is_redundant = col("churners").eqNullSafe(col("churners_next")) & col(
        "stayers"
    ).eqNullSafe(col("stayers_next"))
    vertices = score_counts.filter(
        (col("churners_total") > 0)
        & (col("stayers_total") > 0)
        & (is_max_score | ~is_redundant)
    )
    points = _with_origin_step(vertices).select(
        "model_name",
        SLICE,
        coalesce("score", lit(math.inf)).alias("score"),
        (col("stayers_so_far") / col("stayers_total")).alias("fpr"),
        (col("churners_so_far") / col("churners_total")).alias("tpr"),
    )
    point_counts = materialize_parquet(points).withColumn("points", lit(1))
    return with_running_totals(
        point_counts, ["points"], "score", ["model_name"], descending=True
    ).select(
        "model_name",
        (col("points_so_far") - 1).alias("point_no"),
        nullif("score", lit(math.inf)).alias("threshold"),
        "fpr",
        "tpr",
        (col("points_total") - 1).alias("last_point"),
    )


def roc_curve(score_counts: DataFrame) -> DataFrame:
    """Return the ROC points of each model that has both classes, numbered from the origin.

    Intermediate points with identical incoming and outgoing steps are dropped, since they are collinear.
    """
    return _numbered_roc_points(score_counts).drop("last_point")


def downsample_roc_curve(
    score_counts: DataFrame, max_points: int = DASHBOARD_POINTS
) -> DataFrame:
    """Downsample each model's ROC curve to at most `max_points` evenly spaced points, including both endpoints."""
    if max_points < 2:
        raise ValueError("A thinned curve needs at least its two ends")
    n_intervals = max_points - 1
    # Keep the points numbered i * last_point div n_intervals. For each point, test the smallest i that could map to it.
    smallest_i = f"(point_no * {n_intervals} + last_point - 1) div last_point"
    return (
        _numbered_roc_points(score_counts)
        .filter(f"({smallest_i}) * last_point div {n_intervals} = point_no")
        .drop("last_point")
    )


def cumulative_gains(score_counts: DataFrame, parts: int) -> DataFrame:
    """Compute each model's cumulative precision, recall and lift over `parts` equal-sized buckets, top scores first.

    When a bucket boundary falls within tied scores, their churners are allocated proportionally.
    """
    tie_count = col("churners") + col("stayers")
    n = col("churners_total") + col("stayers_total")
    rank_ranges = score_counts.withColumns(
        {
            "before": _predicted_positives() - tie_count,
            "through": _predicted_positives(),
            "n": n,
        }
    )
    first_bucket = expr(f"before * {parts:d} div n + 1")
    last_bucket = expr(f"through * {parts:d} div n")
    n_targeted = col("part") * n / parts
    true_positives = (
        col("churners_so_far")
        - col("churners") * (_predicted_positives() - n_targeted) / tie_count
    )
    return (
        rank_ranges.filter(first_bucket <= last_bucket)
        .withColumn("part", explode(sequence(first_bucket, last_bucket)))
        .select(
            "model_name",
            col("part").cast("int"),
            col("score").alias("lowest_score"),
            (true_positives / n_targeted).alias("precision"),
            try_divide(true_positives, "churners_total").alias("recall"),
            try_divide(true_positives / n_targeted * n, "churners_total").alias("lift"),
        )
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Compute the row count, mean score, observed churn rate and share of churners for each score band of a model."""
    band_stats = (
        _valid_predictions(predictions)
        .groupBy("model_name", score_band(col("score")).alias("score_band"))
        .agg(
            count("*").alias("n"),
            avg("score").alias("mean_score"),
            F.sum("churners").alias("churners"),
        )
    )
    model_window = Window.partitionBy("model_name")  # At most ten bands per partition.
    return band_stats.withColumns(
        {
            "churn_rate": col("churners") / col("n"),
            "share_of_churners": try_divide(
                "churners", F.sum("churners").over(model_window)
            ),
        }
    ).drop("churners")


def approx_roc_auc(predictions: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Approximate ROC AUC within `tolerance`, in one pass that shuffles only a quantile sketch per model and class.

    Each class is represented by k = 2 / tolerance evenly spaced quantiles, which shifts its CDF by at most 1 / (2k)
    plus the sketch error of 1 / (10k). The AUC error is bounded by the sum over both classes: 0.6 * tolerance.
    Quantiles adapt to the score distribution, so the bound also holds for tied or tightly clustered scores.
    """
    k = round(2 / tolerance)
    midpoints = split(lit(" ".join(str((i + 0.5) / k) for i in range(k))), " ").cast(
        "array<double>"
    )
    sketches = (
        _valid_predictions(predictions)
        .coalesce(get_shuffle_partitions(predictions.sparkSession))
        .groupBy("model_name", "churners", "stayers")
        .agg(
            count("*").alias("n"),
            percentile_approx("score", midpoints, 10 * k).alias("quantiles"),
        )
    )
    quantile_counts = (
        sketches.withColumn("score", explode("quantiles"))
        .groupBy("model_name", "score")
        .agg(
            *[
                F.max(col(class_col) * col("n")).alias(f"n_{class_col}")
                for class_col in _CLASSES
            ],
            *[F.sum(class_col).alias(class_col) for class_col in _CLASSES],
        )
    )
    score_window = Window.partitionBy("model_name").orderBy(
        desc("score")
    )  # At most 2 * k scores per partition.
    return (
        quantile_counts.withColumn(
            "churners_so_far", F.sum("churners").over(score_window)
        )
        .groupBy("model_name")
        .agg(
            *[F.max(name).alias(name) for name in ("n_churners", "n_stayers")],
            _roc_auc().alias("roc_auc"),
        )
    )
