WITH by_score AS (
    SELECT model_name, score, count(*) FILTER (churn_flag = 1) AS pos, count(*) FILTER (churn_flag = 0) AS neg
    FROM holdout_scores
    WHERE churn_flag IN (0, 1) AND NOT isnan(score) AND model_name = 'logistic_regression'
    GROUP BY ALL
), steps AS (
    SELECT
        *,
        (sum(pos) OVER falling)::BIGINT AS tp,
        (sum(neg) OVER falling)::BIGINT AS fp,
        (sum(pos) OVER model)::BIGINT AS all_pos,
        (sum(neg) OVER model)::BIGINT AS all_neg
    FROM by_score
    WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY score DESC)
), chosen AS (
    SELECT coalesce(first(score ORDER BY tp DESC, score) FILTER (100 * tp >= 55 * (tp + fp)), 0.5) FROM steps
), cells AS (
    SELECT
        coalesce(sum(neg) FILTER (score < (FROM chosen)), 0)::BIGINT AS tn,
        coalesce(sum(neg) FILTER (score >= (FROM chosen)), 0)::BIGINT AS fp,
        coalesce(sum(pos) FILTER (score < (FROM chosen)), 0)::BIGINT AS fn,
        coalesce(sum(pos) FILTER (score >= (FROM chosen)), 0)::BIGINT AS tp
    FROM by_score
)
SELECT
    'logistic_regression' AS model_name,
    (FROM chosen) AS threshold,
    (tp + tn) / greatest(tp + tn + fp + fn, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (SELECT sum(pos * (all_neg - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) FROM steps) AS roc_auc,
    tn AS true_negatives, fp AS false_positives, fn AS false_negatives, tp AS true_positives
FROM cells
