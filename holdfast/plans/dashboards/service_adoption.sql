SELECT
    attribute,
    value,
    count(*) AS n_customers,
    100 * n_customers / sum(n_customers) OVER (PARTITION BY attribute) AS pct_of_attribute,
    count(*) FILTER (customer_status = 'Churned') AS n_churned,
    n_churned / nullif(count(*) FILTER (customer_status IN ('Stayed', 'Churned')), 0) AS churn_rate
FROM customer_data UNPIVOT (value FOR attribute IN (
    phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection_plan,
    premium_support, streaming_tv, streaming_movies, streaming_music, unlimited_data, paperless_billing
))
GROUP BY attribute, value
