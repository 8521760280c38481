SELECT
    churn_category,
    churn_reason,
    count(*) AS n_customers,
    100 * n_customers / sum(n_customers) OVER (PARTITION BY churn_category) AS pct_of_category,
    coalesce(sum(nullif(total_revenue, 'NaN')), 0) AS revenue,
    (row_number() OVER (
        PARTITION BY churn_category ORDER BY n_customers DESC, churn_reason NULLS LAST
    ))::INTEGER AS rank
FROM customer_data
WHERE customer_status = 'Churned'
GROUP BY churn_category, churn_reason
