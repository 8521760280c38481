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
), chosen AS (
    SELECT model_name, first(score ORDER BY tp DESC, score) FILTER (100 * tp >= 55 * (tp + fp)) AS best
    FROM steps
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(best, 0.5) AS threshold, best IS NULL AS is_fallback, (score >= threshold)::INTEGER AS flagged
    FROM by_score JOIN chosen USING (model_name)
)
SELECT
    model_name,
    threshold,
    is_fallback,
    sum(flagged * (pos + neg))::BIGINT AS n_flagged,
    sum(flagged * pos) / greatest(n_flagged, 1) AS "precision",
    sum(flagged * pos) / greatest(sum(pos), 1) AS recall
FROM judged
GROUP BY model_name, threshold, is_fallback
