SELECT
    variable,
    value,
    count(*) AS n,
    count(*) FILTER (customer_status = 'Churned') AS n_churned,
    n_churned / n AS churn_rate,
    (row_number() OVER (PARTITION BY variable ORDER BY churn_rate DESC, value))::INTEGER AS rank
FROM customer_data UNPIVOT (value FOR variable IN (contract, internet_service, value_deal, payment_method))
WHERE customer_status IN ('Stayed', 'Churned')
GROUP BY variable, value
