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
    fields[1] AS customer_id,
    fields[2] AS gender,
    try_cast(fields[3] AS INTEGER) AS age,
    fields[4] AS married,
    fields[5] AS state,
    try_cast(fields[6] AS INTEGER) AS number_of_referrals,
    try_cast(fields[7] AS INTEGER) AS tenure_in_months,
    fields[8] AS value_deal,
    fields[9] AS phone_service,
    fields[10] AS multiple_lines,
    fields[11] AS internet_service,
    fields[12] AS internet_type,
    fields[13] AS online_security,
    fields[14] AS online_backup,
    fields[15] AS device_protection_plan,
    fields[16] AS premium_support,
    fields[17] AS streaming_tv,
    fields[18] AS streaming_movies,
    fields[19] AS streaming_music,
    fields[20] AS unlimited_data,
    fields[21] AS contract,
    fields[22] AS paperless_billing,
    fields[23] AS payment_method,
    try_cast(fields[24] AS DOUBLE) AS monthly_charge,
    try_cast(fields[25] AS DOUBLE) AS total_charges,
    try_cast(fields[26] AS DOUBLE) AS total_refunds,
    try_cast(fields[27] AS DOUBLE) AS total_extra_data_charges,
    try_cast(fields[28] AS DOUBLE) AS total_long_distance_charges,
    try_cast(fields[29] AS DOUBLE) AS total_revenue,
    fields[30] AS customer_status,
    fields[31] AS churn_category,
    fields[32] AS churn_reason
FROM judged
WHERE NOT skipped AND sound AND first_bad_number IS NULL
