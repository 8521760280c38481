WITH base AS (
    FROM customer_data
    WHERE customer_status IN ('Stayed', 'Churned') AND monthly_charge >= 0 AND NOT isnan(monthly_charge)
), answers AS (
    SELECT customer_status, variable, coalesce(value, CASE
        WHEN variable = 'value_deal' THEN 'No Deal'
        WHEN variable = 'multiple_lines' THEN 'No Phone Service'
        WHEN variable SIMILAR TO 'internet_type|(online|device|premium|streaming|unlimited)_.*'
            THEN 'No Internet Service'
    END) AS category
    FROM base UNPIVOT INCLUDE NULLS (value FOR variable IN (
        gender, married, value_deal, internet_service, contract, paperless_billing, payment_method,
        internet_type, online_security, online_backup, device_protection_plan, premium_support,
        streaming_tv, streaming_movies, streaming_music, unlimited_data, multiple_lines
    ))
), counted AS (
    SELECT variable, category, customer_status, count(*) AS n FROM answers WHERE category IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT variable, category, customer_status, coalesce(counted.n, 0) AS observed, r.n * c.n / t.n AS expected
    FROM (SELECT variable, category, sum(n) AS n FROM counted GROUP BY ALL) r
    JOIN (SELECT variable, customer_status, sum(n) AS n FROM counted GROUP BY ALL) c USING (variable)
    JOIN (SELECT variable, sum(n) AS n FROM counted GROUP BY ALL) t USING (variable)
    LEFT JOIN counted USING (variable, category, customer_status)
)
SELECT * FROM cells
