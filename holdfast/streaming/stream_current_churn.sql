WITH latest AS (
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    contract,
    count(*) AS n_customers,
    count(*) FILTER (customer_status = 'Joined') AS n_joined,
    count(*) FILTER (customer_status = 'Stayed') AS n_stayed,
    count(*) FILTER (customer_status = 'Churned') AS n_churned,
    n_churned / nullif(n_stayed + n_churned, 0) AS churn_rate
FROM latest
GROUP BY contract
