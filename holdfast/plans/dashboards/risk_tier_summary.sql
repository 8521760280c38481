WITH scores AS (
    SELECT risk_tier AS tier, true AS is_row, predicted_churn, nullif(churn_risk_score, 'NaN') AS score
    FROM customer_scores
)
SELECT
    risk_tier,
    tier_order,
    count(is_row) AS n_customers,
    count(*) FILTER (predicted_churn = 1) AS n_predicted,
    avg(score) AS mean,
    stddev_samp(score) AS std,
    min(score) AS min,
    quantile_cont(score, 0.25) AS p25,
    quantile_cont(score, 0.50) AS p50,
    quantile_cont(score, 0.75) AS p75,
    max(score) AS max
FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('All', 4)) tiers (risk_tier, tier_order)
LEFT JOIN scores ON risk_tier IN (tier, 'All')
GROUP BY risk_tier, tier_order
