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
), cells AS (
    SELECT file_name, unnest(range(1, 33)) AS place, unnest(fields) AS field FROM split WHERE sound AND NOT skipped
)
SELECT
    file_name,
    [
        'customer_id', 'gender', 'age', 'married', 'state', 'number_of_referrals', 'tenure_in_months', 'value_deal',
        'phone_service', 'multiple_lines', 'internet_service', 'internet_type', 'online_security', 'online_backup',
        'device_protection_plan', 'premium_support', 'streaming_tv', 'streaming_movies', 'streaming_music',
        'unlimited_data', 'contract', 'paperless_billing', 'payment_method', 'monthly_charge', 'total_charges',
        'total_refunds', 'total_extra_data_charges', 'total_long_distance_charges', 'total_revenue',
        'customer_status', 'churn_category', 'churn_reason'
    ][place] AS column_name,
    CASE
        WHEN bool_and(field SIMILAR TO '-?[0-9]+') AND count(try_cast(field AS INTEGER)) = count(field) THEN 'int'
        WHEN bool_and(field SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) - count(field) AS n_empty,
    count(*) FILTER (field IN ('NA', 'N/A', 'None', 'null', 'NaN')) AS n_null_tokens,
    inferred_type <> CASE
        WHEN place IN (3, 6, 7) THEN 'int' WHEN place BETWEEN 24 AND 29 THEN 'double' ELSE 'string'
    END AS drifted
FROM cells
GROUP BY file_name, place
