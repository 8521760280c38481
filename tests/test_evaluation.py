"""Test edge cases in classifier evaluation."""

import pytest

from holdfast.learning.names import MODEL_NAMES
from holdfast.operators import evaluation
from tests.support import assert_rows_equal


def create_score_steps(spark, **models):
    """Build cumulative counts by score from each model's (score, n_positives, n_negatives) tuples."""
    rows = [
        (name, label, score)
        for name, score_counts in models.items()
        for score, n_positives, n_negatives in score_counts
        for label in [1] * n_positives + [0] * n_negatives
    ]
    return evaluation.cumulative_counts_by_score(
        spark.createDataFrame(rows, "model_name string, churn_flag int, score double")
    )


def test_metrics_match_confusion_matrix(spark):
    point = evaluation.operating_points(
        create_score_steps(spark, model=[(0.3, 281, 229), (0.1, 60, 612)])
    ).first()
    assert (point.threshold, point.is_fallback) == (0.3, False)
    actual = (point.accuracy, point.precision, point.recall, point.f1)
    assert actual == pytest.approx((0.7555, 0.5510, 0.8240, 0.6604), abs=5e-5)


def test_threshold_search_handles_non_monotonic_precision_and_falls_back_without_candidates(
    spark,
):
    non_monotonic = [(0.9, 1, 0), (0.8, 0, 9), (0.4, 10, 0), (0.2, 1, 30)]
    steps = create_score_steps(
        spark, dips=non_monotonic, poor=[(0.5, 1, 2), (0.1, 1, 5)]
    )
    points = evaluation.operating_points(steps).select(
        "model_name", "threshold", "is_fallback", "true_positives"
    )
    assert_rows_equal(points, [("dips", 0.4, False, 11), ("poor", 0.5, True, 1)])


def test_best_model_is_selected_by_rounded_recall_then_preference_order(spark):
    steps = create_score_steps(
        spark,
        boosted_trees=[(0.9, 2001, 0), (0.5, 1999, 1)],
        decision_tree=[(0.9, 1, 0), (0.5, 1, 1)],
        another=[(0.9, 1, 0), (0.5, 1, 1)],
        halfway=[(0.9, 1, 0), (0.5, 15, 1)],
    )
    comparison = evaluation.compare_models(steps, MODEL_NAMES).select(
        "model_name", "recall", "is_winner"
    )
    tied_models = [
        ("boosted_trees", 0.5, False),
        ("decision_tree", 0.5, True),
        ("another", 0.5, False),
    ]
    assert_rows_equal(comparison, [*tied_models, ("halfway", 0.062, False)])


def test_roc_curve_drops_collinear_intermediate_points(spark):
    steps = create_score_steps(
        spark, model=[(0.9, 1, 0), (0.8, 1, 0), (0.7, 1, 0), (0.6, 0, 1), (0.5, 0, 1)]
    )
    points = evaluation.roc_curve(steps).drop("model_name")
    assert_rows_equal(
        points,
        [
            (0, None, 0.0, 0.0),
            (1, 0.9, 0.0, 1 / 3),
            (2, 0.7, 0.0, 1.0),
            (3, 0.5, 1.0, 1.0),
        ],
    )


def test_downsampling_keeps_evenly_spaced_points_for_any_curve_length(spark):
    lengths = (2, 5, 6, 7, 8, 13, 100)
    models = {
        str(length): [(i / length, i % 2, 1 - i % 2) for i in range(length)]
        for length in lengths
    }
    downsampled = evaluation.downsample_roc_curve(
        create_score_steps(spark, **models), max_points=7
    ).select("model_name", "point_no")
    assert_rows_equal(
        downsampled,
        {(str(length), i * length // 6) for length in lengths for i in range(7)},
    )
