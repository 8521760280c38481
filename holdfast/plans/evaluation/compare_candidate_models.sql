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
), cells AS (
    SELECT
        model_name,
        sum(if(score > 0.5, pos, 0)) AS caught,
        sum(if(score > 0.5, pos + neg, 0)) AS flagged,
        sum(if(score > 0.5, pos, neg)) AS correct,
        sum(pos) AS churners,
        sum(pos + neg) AS n,
        sum(pos * (all_neg - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS area
    FROM steps
    GROUP BY ALL
)
SELECT
    model_name,
    round_even(1000 * correct / n, 0) / 1000 AS accuracy,
    round_even(1000 * caught / greatest(flagged, 1), 0) / 1000 AS "precision",
    round_even(1000 * caught / greatest(churners, 1), 0) / 1000 AS recall,
    round_even(2000 * caught / greatest(flagged + churners, 1), 0) / 1000 AS f1,
    round_even(area, 3) AS roc_auc,
    1 = row_number() OVER (
        ORDER BY
            recall DESC,
            list_position(['logistic_regression', 'decision_tree', 'random_forest', 'boosted_trees'], model_name),
            model_name
    ) AS is_winner
FROM cells
