WITH base AS (
    SELECT *, customer_status = 'Joined' AS is_new
    FROM customer_data
    WHERE customer_status IN ('Stayed', 'Churned', 'Joined') AND monthly_charge >= 0 AND NOT isnan(monthly_charge)
        AND age IS NOT NULL AND number_of_referrals IS NOT NULL AND tenure_in_months IS NOT NULL
), answers AS (
    SELECT row_no, is_new, variable, coalesce(value, CASE
        WHEN variable = 'value_deal' THEN 'No Deal'
        WHEN variable = 'multiple_lines' THEN 'No Phone Service'
        WHEN variable SIMILAR TO 'internet_type|(online|device|premium|streaming|unlimited)_.*'
            THEN 'No Internet Service'
        ELSE 'nan'
    END) AS category
    FROM base UNPIVOT INCLUDE NULLS (value FOR variable IN (
        gender, married, state, value_deal, phone_service, multiple_lines, internet_service,
        internet_type, online_security, online_backup, device_protection_plan, premium_support,
        streaming_tv, streaming_movies, streaming_music, unlimited_data, contract, paperless_billing, payment_method
    ))
), numbers AS (
    SELECT row_no, is_new, variable, nullif(value::DOUBLE, 'NaN') AS value
    FROM base UNPIVOT INCLUDE NULLS (value FOR variable IN (
        age, number_of_referrals, tenure_in_months, monthly_charge
    ))
), encoded AS (
    SELECT is_new, variable AS feature, value FROM numbers
    UNION ALL
    SELECT is_new, variable || '_' || known, (category = known)::DOUBLE
    FROM answers JOIN (SELECT DISTINCT variable, category AS known FROM answers WHERE NOT is_new) USING (variable)
)
SELECT
    feature,
    avg(value) FILTER (NOT is_new) AS mean,
    coalesce(nullif(stddev_pop(value) FILTER (NOT is_new), 0), 1) AS scale,
    (avg(value) FILTER (is_new) - mean) / scale AS joined_mean_z
FROM encoded
GROUP BY feature
HAVING mean IS NOT NULL
