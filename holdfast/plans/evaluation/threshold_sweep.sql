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
    score AS threshold,
    tp + fp AS n_flagged,
    tp / (tp + fp) AS "precision",
    tp / all_pos AS recall,
    if(tp = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
FROM steps
WHERE all_pos > 0
UNION ALL SELECT DISTINCT model_name, NULL, 0, 1, 0, 0 FROM steps WHERE all_pos > 0
