WITH customers AS (
    SELECT *, (
        SELECT max(predicted_churn) FROM customer_scores s
        WHERE s.customer_id = c.customer_id AND predicted_churn IN (0, 1)
    ) AS verdict
    FROM customer_data c
    WHERE customer_status IN ('Stayed', 'Churned', 'Joined')
)
SELECT
    state,
    contract,
    count(*) FILTER (customer_status <> 'Joined') AS n_known,
    count(*) FILTER (customer_status = 'Churned') / nullif(n_known, 0) AS historical_rate,
    count(*) FILTER (customer_status = 'Joined') AS n_joined,
    count(verdict) FILTER (customer_status = 'Joined') AS n_scored,
    avg(verdict) FILTER (customer_status = 'Joined') AS predicted_rate
FROM customers
GROUP BY state, contract
