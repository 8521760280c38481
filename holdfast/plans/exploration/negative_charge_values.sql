SELECT
    monthly_charge,
    count(*) AS n_rows,
    count(*) FILTER (customer_status = 'Stayed') AS n_stayed,
    count(*) FILTER (customer_status = 'Churned') AS n_churned,
    count(*) FILTER (customer_status = 'Joined') AS n_joined,
    count(value_deal) AS n_with_deal
FROM customer_data
WHERE monthly_charge < 0
GROUP BY ALL
