WITH variables AS (
    FROM unnest([
        'customer_id', 'gender', 'age', 'married', 'state', 'number_of_referrals', 'tenure_in_months', 'value_deal',
        'phone_service', 'multiple_lines', 'internet_service', 'internet_type', 'online_security', 'online_backup',
        'device_protection_plan', 'premium_support', 'streaming_tv', 'streaming_movies', 'streaming_music',
        'unlimited_data', 'contract', 'paperless_billing', 'payment_method', 'monthly_charge', 'total_charges',
        'total_refunds', 'total_extra_data_charges', 'total_long_distance_charges', 'total_revenue',
        'customer_status', 'churn_category', 'churn_reason'
    ]) WITH ORDINALITY AS listed (variable, position)
), gaps AS (
    SELECT row_no, variable, is_gap
    FROM (
        SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL
            OR (typeof(COLUMNS(* EXCLUDE (row_no))) = 'DOUBLE' AND COLUMNS(* EXCLUDE (row_no))::VARCHAR LIKE '%nan')
        FROM customer_data
    ) UNPIVOT (is_gap FOR variable IN (COLUMNS(* EXCLUDE (row_no))))
), counted AS (
    SELECT variable, position, count(*) FILTER (is_gap) AS n_missing, count(row_no) AS n_cases
    FROM variables LEFT JOIN gaps USING (variable)
    GROUP BY ALL
)
SELECT
    variable, position::INTEGER AS position, n_missing, n_cases, 100 * n_missing / greatest(n_cases, 1) AS pct_missing
FROM counted
