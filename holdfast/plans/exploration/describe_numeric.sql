WITH known AS (
    FROM customer_data WHERE customer_status IN ('Stayed', 'Churned')
), variables AS (
    FROM unnest([
        'age', 'number_of_referrals', 'tenure_in_months', 'monthly_charge', 'total_charges', 'total_revenue'
    ]) WITH ORDINALITY AS listed (variable, position)
), numbers AS (
    SELECT row_no, variable, nullif(value::DOUBLE, 'NaN') AS value
    FROM known UNPIVOT INCLUDE NULLS (value FOR variable IN (
        age, number_of_referrals, tenure_in_months, monthly_charge, total_charges, total_revenue
    ))
)
SELECT
    variable,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.50) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM variables LEFT JOIN numbers USING (variable)
GROUP BY variable
