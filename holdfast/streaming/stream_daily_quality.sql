SELECT
    changed_at::DATE AS day,
    count(*) AS n_updates,
    count(*) FILTER (customer_id IS NULL) AS n_null_id,
    count(*) FILTER (customer_status NOT IN ('Joined', 'Stayed', 'Churned')) AS n_bad_status,
    count(*) FILTER (customer_status = 'Churned'
        AND churn_category NOT IN ('Price', 'Competitor', 'Dissatisfaction', 'Attitude', 'Other')) AS n_bad_category,
    count(*) FILTER (monthly_charge < 0) AS n_negative_charge
FROM (SELECT DISTINCT * FROM customer_updates)
GROUP BY ALL
