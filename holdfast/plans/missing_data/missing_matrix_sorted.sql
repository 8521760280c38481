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
        WHERE customer_status IN ('Stayed', 'Churned')
    ) UNPIVOT (is_gap FOR variable IN (COLUMNS(* EXCLUDE (row_no))))
), masks AS (
    SELECT row_no, string_agg(if(is_gap, '1', '0'), '' ORDER BY position) AS mask
    FROM gaps JOIN variables USING (variable)
    GROUP BY row_no
)
SELECT row_no, row_number() OVER (ORDER BY internet_service NULLS LAST, row_no) AS position, internet_service, mask
FROM masks JOIN customer_data USING (row_no)
