SELECT
    internet_type IS NULL AS internet_type_na,
    online_security IS NULL AS online_security_na,
    online_backup IS NULL AS online_backup_na,
    device_protection_plan IS NULL AS device_protection_plan_na,
    premium_support IS NULL AS premium_support_na,
    streaming_tv IS NULL AS streaming_tv_na,
    streaming_movies IS NULL AS streaming_movies_na,
    streaming_music IS NULL AS streaming_music_na,
    unlimited_data IS NULL AS unlimited_data_na,
    (9 - list_count([
        internet_type, online_security, online_backup, device_protection_plan, premium_support,
        streaming_tv, streaming_movies, streaming_music, unlimited_data
    ]))::INTEGER AS n_missing_variables,
    count(*) AS n_rows
FROM customer_data
WHERE customer_status IN ('Stayed', 'Churned')
GROUP BY ALL
