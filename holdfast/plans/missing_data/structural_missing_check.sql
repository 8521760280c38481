WITH variables AS (
    FROM unnest([
        'internet_type', 'online_security', 'online_backup', 'device_protection_plan', 'premium_support',
        'streaming_tv', 'streaming_movies', 'streaming_music', 'unlimited_data'
    ]) WITH ORDINALITY AS listed (variable, position)
), gaps AS (
    SELECT row_no, internet_service, variable
    FROM customer_data UNPIVOT INCLUDE NULLS (value FOR variable IN (
        internet_type, online_security, online_backup, device_protection_plan, premium_support,
        streaming_tv, streaming_movies, streaming_music, unlimited_data
    ))
    WHERE customer_status IN ('Stayed', 'Churned') AND value IS NULL
)
SELECT
    variable,
    count(row_no) AS n_missing,
    count(*) FILTER (internet_service = 'No') AS n_missing_without_internet,
    count(*) FILTER (internet_service = 'Yes') AS n_missing_with_internet,
    n_missing = n_missing_without_internet AS explained_by_no_internet
FROM variables LEFT JOIN gaps USING (variable)
GROUP BY variable
