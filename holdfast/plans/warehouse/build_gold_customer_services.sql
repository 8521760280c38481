SELECT customer_id, attribute, value
FROM customer_data UNPIVOT (value FOR attribute IN (
    phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection_plan,
    premium_support, streaming_tv, streaming_movies, streaming_music, unlimited_data, paperless_billing
))
