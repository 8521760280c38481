WITH split AS (
    SELECT
        *,
        line = '' OR starts_with(line, 'Customer_ID,') AS skipped,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){32}') AS sound
    FROM customer_csv
), judged AS (
    SELECT *, list_min(
        [i FOR i IN [3, 6, 7] IF NOT fields[i] SIMILAR TO '-?[0-9]+'
            OR fields[i] IS NOT NULL AND try_cast(fields[i] AS INTEGER) IS NULL]
        || [i FOR i IN range(24, 30) IF NOT fields[i] SIMILAR TO '-?[0-9]+(\.[0-9]+)?']
    ) AS first_bad_number
    FROM split
)
SELECT
    line_no,
    file_name,
    if(sound, 'bad_number', 'bad_shape') AS reason,
    [
        'customer_id', 'gender', 'age', 'married', 'state', 'number_of_referrals', 'tenure_in_months', 'value_deal',
        'phone_service', 'multiple_lines', 'internet_service', 'internet_type', 'online_security', 'online_backup',
        'device_protection_plan', 'premium_support', 'streaming_tv', 'streaming_movies', 'streaming_music',
        'unlimited_data', 'contract', 'paperless_billing', 'payment_method', 'monthly_charge', 'total_charges',
        'total_refunds', 'total_extra_data_charges', 'total_long_distance_charges', 'total_revenue',
        'customer_status', 'churn_category', 'churn_reason'
    ][if(sound, first_bad_number, NULL)] AS column_name,
    line
FROM judged
WHERE NOT skipped AND (NOT sound OR first_bad_number IS NOT NULL)
