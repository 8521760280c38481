WITH gold AS (
    SELECT
        *,
        'all' AS "all",
        CASE
            WHEN monthly_charge < 20 THEN '<20' WHEN monthly_charge < 50 THEN '20-50'
            WHEN monthly_charge < 100 THEN '50-100' ELSE '>100'
        END AS monthly_charge_range
    FROM customer_data
)
SELECT
    dimension,
    value,
    count(*) AS n_customers,
    count(*) FILTER (customer_status = 'Joined') AS n_joined,
    count(*) FILTER (customer_status = 'Churned') AS n_churned,
    n_churned / nullif(count(*) FILTER (customer_status IN ('Stayed', 'Churned')), 0) AS churn_rate,
    coalesce(sum(nullif(total_revenue, 'NaN')) FILTER (customer_status = 'Churned'), 0) AS churned_revenue
FROM gold UNPIVOT INCLUDE NULLS (value FOR dimension IN (
    "all", gender, state, contract, payment_method, internet_type, monthly_charge_range
))
GROUP BY dimension, value
