WITH offenders (table_name, column_name, value) AS (
    SELECT 'customer_data', 'customer_status', customer_status FROM customer_data
    WHERE customer_status NOT IN ('Joined', 'Stayed', 'Churned')
    UNION ALL SELECT 'customer_data', 'churn_category', churn_category FROM customer_data
    WHERE customer_status = 'Churned'
        AND churn_category NOT IN ('Price', 'Competitor', 'Dissatisfaction', 'Attitude', 'Other')
    UNION ALL SELECT 'customer_scores', 'risk_tier', risk_tier FROM customer_scores
    WHERE risk_tier NOT IN ('Low', 'Medium', 'High')
    UNION ALL SELECT 'customer_scores', 'predicted_churn', predicted_churn::VARCHAR FROM customer_scores
    WHERE predicted_churn NOT IN (0, 1)
)
SELECT *, count(*) AS n_rows FROM offenders GROUP BY ALL
