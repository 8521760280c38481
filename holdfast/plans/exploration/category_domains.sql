SELECT variable, value, count(*) AS n_rows
FROM customer_data UNPIVOT INCLUDE NULLS (value FOR variable IN (
    gender, married, state, value_deal, phone_service, multiple_lines, internet_service,
    internet_type, online_security, online_backup, device_protection_plan, premium_support,
    streaming_tv, streaming_movies, streaming_music, unlimited_data, contract, paperless_billing, payment_method,
    customer_status, churn_category
))
GROUP BY ALL
