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
), corners AS (
    SELECT model_name, score, fp / all_neg AS fpr, tp / all_pos AS tpr
    FROM steps
    WHERE all_pos > 0 AND all_neg > 0
    WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
        OR pos IS DISTINCT FROM lead(pos) OVER falling
        OR neg IS DISTINCT FROM lead(neg) OVER falling
), points AS (
    SELECT row_number() OVER (ORDER BY score DESC) AS point_no, fpr, tpr FROM corners
    UNION ALL SELECT DISTINCT 0, 0, 0 FROM corners
)
SELECT * FROM points
WHERE (SELECT count(*) FROM points) <= 200
    OR point_no IN (SELECT i * (SELECT count(*) - 1 FROM points) // 199 FROM range(200) wanted (i))
