WITH judged AS (
    SELECT
        *,
        CASE
            WHEN isnan(churn_risk_score) THEN NULL
            WHEN churn_risk_score >= 0.60 THEN 'High'
            WHEN churn_risk_score >= 0.255 THEN 'Medium'
            WHEN churn_risk_score < 0.255 THEN 'Low'
        END AS expected_tier,
        if(expected_tier IN ('Medium', 'High'), 1, 0) AS expected_churn
    FROM customer_scores
), checks (check_name, severity, failing_rows) AS (
    SELECT 'customer_id_unique', 'error', count(*) FROM customer_scores
    WHERE customer_id IN (SELECT customer_id FROM customer_scores GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'customer_id_not_null', 'error', count(*) FROM customer_scores
    WHERE customer_id IS NULL
    UNION ALL SELECT 'customer_id_known', 'error', count(customer_id) FROM customer_scores
    ANTI JOIN customer_data USING (customer_id)
    UNION ALL SELECT 'risk_tier_accepted', 'error', count(*) FROM customer_scores
    WHERE risk_tier NOT IN ('Low', 'Medium', 'High')
    UNION ALL SELECT 'predicted_churn_accepted', 'error', count(*) FROM customer_scores
    WHERE predicted_churn NOT IN (0, 1)
    UNION ALL SELECT 'tier_matches_score', 'error', count(*) FROM judged
    WHERE risk_tier <> expected_tier OR predicted_churn <> expected_churn
)
SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status FROM checks
