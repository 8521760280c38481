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
), calls AS (
    SELECT *, decile * (all_pos + all_neg) / 10 AS called, (called - (tp + fp - pos - neg)) / (pos + neg) AS share
    FROM steps, range(1, 11) deciles (decile)
)
SELECT
    model_name,
    decile::INTEGER AS decile,
    min(score) AS lowest_score,
    sum(pos * least(share, 1)) / called AS "precision",
    sum(pos * least(share, 1)) / nullif(all_pos, 0) AS recall,
    10 * recall / decile AS lift
FROM calls
WHERE share > 0
GROUP BY model_name, decile, called, all_pos
