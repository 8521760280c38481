WITH checks (check_name, severity, failing_rows) AS (
    SELECT 'customer_id_unique', 'error', count(*) FROM customer_data
    WHERE customer_id IN (SELECT customer_id FROM customer_data GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'customer_id_not_null', 'error', count(*) FROM customer_data
    WHERE customer_id IS NULL
    UNION ALL SELECT 'customer_status_accepted', 'error', count(*) FROM customer_data
    WHERE customer_status NOT IN ('Joined', 'Stayed', 'Churned')
    UNION ALL SELECT 'churn_category_accepted', 'error', count(*) FROM customer_data
    WHERE customer_status = 'Churned'
        AND churn_category NOT IN ('Price', 'Competitor', 'Dissatisfaction', 'Attitude', 'Other')
    UNION ALL SELECT 'monthly_charge_non_negative', 'warn', count(*) FROM customer_data
    WHERE monthly_charge < 0
)
SELECT *, CASE WHEN failing_rows = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks
