SELECT
    model_name,
    CASE
        WHEN score < 0.1 THEN '0.0-0.1'
        WHEN score < 0.2 THEN '0.1-0.2'
        WHEN score < 0.3 THEN '0.2-0.3'
        WHEN score < 0.4 THEN '0.3-0.4'
        WHEN score < 0.5 THEN '0.4-0.5'
        WHEN score < 0.6 THEN '0.5-0.6'
        WHEN score < 0.7 THEN '0.6-0.7'
        WHEN score < 0.8 THEN '0.7-0.8'
        WHEN score < 0.9 THEN '0.8-0.9'
        ELSE '0.9-1.0'
    END AS score_band,
    count(*) AS n,
    avg(score) AS mean_score,
    avg(churn_flag) AS churn_rate,
    sum(churn_flag) / nullif(sum(sum(churn_flag)) OVER (PARTITION BY model_name), 0) AS share_of_churners
FROM holdout_scores
WHERE churn_flag IN (0, 1) AND NOT isnan(score)
GROUP BY model_name, score_band
