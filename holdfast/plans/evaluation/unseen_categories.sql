WITH terms AS (
    SELECT unnest(terms, recursive := true)
    FROM saved_models
    WHERE model_version = (SELECT max(model_version) FROM saved_models)
), answers AS (
    SELECT variable AS source_column, coalesce(value, CASE
        WHEN variable = 'value_deal' THEN 'No Deal'
        WHEN variable = 'multiple_lines' THEN 'No Phone Service'
        WHEN variable SIMILAR TO 'internet_type|(online|device|premium|streaming|unlimited)_.*'
            THEN 'No Internet Service'
    END) AS category
    FROM customer_data UNPIVOT INCLUDE NULLS (value FOR variable IN (
        gender, married, state, value_deal, phone_service, multiple_lines, internet_service,
        internet_type, online_security, online_backup, device_protection_plan, premium_support,
        streaming_tv, streaming_movies, streaming_music, unlimited_data, contract, paperless_billing, payment_method
    ))
    WHERE customer_status = 'Joined' AND monthly_charge >= 0 AND NOT isnan(monthly_charge)
        AND age IS NOT NULL AND number_of_referrals IS NOT NULL AND tenure_in_months IS NOT NULL
)
SELECT source_column AS column_name, category AS value, count(*) AS n_rows
FROM answers ANTI JOIN terms USING (source_column, category)
WHERE category IS NOT NULL
GROUP BY ALL
