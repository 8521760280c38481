SELECT
    row_no,
    customer_id, gender, age, married AS is_married, state, number_of_referrals, tenure_in_months, value_deal,
    phone_service, multiple_lines, internet_service, internet_type, online_security, online_backup,
    device_protection_plan, premium_support, streaming_tv, streaming_movies, streaming_music, unlimited_data,
    contract, paperless_billing, payment_method, monthly_charge, monthly_charge < 0 AS has_negative_monthly_charge,
    total_charges, total_refunds, total_extra_data_charges, total_long_distance_charges, total_revenue,
    customer_status, churn_category, churn_reason,
    if(customer_status = 'Churned', 1, 0) AS churn_flag,
    CASE
        WHEN monthly_charge < 20 THEN '<20' WHEN monthly_charge < 50 THEN '20-50'
        WHEN monthly_charge < 100 THEN '50-100' ELSE '>100'
    END AS monthly_charge_range
FROM customer_data
