WITH by_score AS (
    SELECT model_name, score, count(*) FILTER (churn_flag = 1) AS pos, count(*) FILTER (churn_flag = 0) AS neg
    FROM holdout_scores
    WHERE churn_flag IN (0, 1) AND NOT isnan(score)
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
)
SELECT
    model_name,
    sum(pos + neg)::BIGINT AS n,
    sum(pos) / n AS baseline,
    sum(pos * (all_neg - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
    if(roc_auc IS NULL, NULL, sum(pos / all_pos * tp / (tp + fp))) AS average_precision
FROM steps
GROUP BY model_name
