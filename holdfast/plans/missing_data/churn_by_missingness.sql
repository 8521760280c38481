WITH variables AS (
    FROM unnest([
        'age', 'number_of_referrals', 'tenure_in_months', 'monthly_charge', 'gender', 'married', 'state',
        'value_deal', 'phone_service', 'multiple_lines', 'internet_service', 'internet_type', 'online_security',
        'online_backup', 'device_protection_plan', 'premium_support', 'streaming_tv', 'streaming_movies',
        'streaming_music', 'unlimited_data', 'contract', 'paperless_billing', 'payment_method'
    ]) WITH ORDINALITY AS listed (variable, position)
), gaps AS (
    SELECT row_no, variable, is_gap
    FROM (
        SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL
            OR (typeof(COLUMNS(* EXCLUDE (row_no))) = 'DOUBLE' AND COLUMNS(* EXCLUDE (row_no))::VARCHAR LIKE '%nan')
        FROM customer_data
        WHERE customer_status IN ('Stayed', 'Churned')
    ) UNPIVOT (is_gap FOR variable IN (COLUMNS(* EXCLUDE (row_no))))
), outcomes AS (
    SELECT variable, is_gap, (customer_status = 'Churned')::INTEGER AS churned
    FROM gaps JOIN customer_data USING (row_no)
)
SELECT
    variable,
    count(*) FILTER (is_gap) AS n_missing,
    avg(churned) FILTER (is_gap) AS churn_rate_missing,
    avg(churned) FILTER (NOT is_gap) AS churn_rate_present
FROM variables LEFT JOIN outcomes USING (variable)
GROUP BY variable
