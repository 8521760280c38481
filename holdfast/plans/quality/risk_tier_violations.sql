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
)
SELECT * FROM judged WHERE risk_tier <> expected_tier OR predicted_churn <> expected_churn
