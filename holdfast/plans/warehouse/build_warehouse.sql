WITH silver AS (
    SELECT count(*) AS n, list_sum([
        count(customer_id) > count(DISTINCT customer_id),
        count(*) > count(customer_id),
        bool_or(customer_status NOT IN ('Joined', 'Stayed', 'Churned')),
        bool_or(customer_status = 'Churned'
            AND churn_category NOT IN ('Price', 'Competitor', 'Dissatisfaction', 'Attitude', 'Other'))
    ]::INTEGER[])::INTEGER AS failed
    FROM customer_data
), at_risk AS (
    SELECT
        customer_id, risk_tier, predicted_churn,
        CASE
            WHEN isnan(churn_risk_score) THEN NULL
            WHEN churn_risk_score >= 0.60 THEN 'High'
            WHEN churn_risk_score >= 0.255 THEN 'Medium'
            WHEN churn_risk_score < 0.255 THEN 'Low'
        END AS expected_tier,
        if(expected_tier IN ('Medium', 'High'), 1, 0) AS expected_churn
    FROM customer_scores JOIN customer_data USING (customer_id)
), ml AS (
    SELECT count(*) AS n, list_sum([
        count(customer_id) > count(DISTINCT customer_id),
        bool_or(risk_tier NOT IN ('Low', 'Medium', 'High')),
        bool_or(predicted_churn NOT IN (0, 1)),
        bool_or(risk_tier <> expected_tier OR predicted_churn <> expected_churn)
    ]::INTEGER[])::INTEGER AS failed
    FROM at_risk
), models (model, row_count, failed_checks) AS (
    SELECT 'silver_customers', n, failed FROM silver
    UNION ALL SELECT 'gold_customer_data', n, 0 FROM silver
    UNION ALL SELECT 'ml_customers_at_risk', n, failed FROM ml
    UNION ALL SELECT 'gold_customer_services', count(*), 0 FROM customer_data UNPIVOT (value FOR attribute IN (
        phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection_plan,
        premium_support, streaming_tv, streaming_movies, streaming_music, unlimited_data, paperless_billing
    ))
)
SELECT
    *,
    CASE
        WHEN failed_checks > 0 THEN 'failed' WHEN (SELECT failed FROM silver) > 0 THEN 'blocked' ELSE 'ok'
    END AS status
FROM models
