WITH base AS (
    FROM customer_data
    WHERE customer_status IN ('Stayed', 'Churned') AND monthly_charge >= 0 AND NOT isnan(monthly_charge)
), numbers AS (
    SELECT customer_status, variable, nullif(value::DOUBLE, 'NaN') AS value
    FROM base UNPIVOT INCLUDE NULLS (value FOR variable IN (
        monthly_charge, age, number_of_referrals
    ))
), boxes AS (
    SELECT
        variable,
        customer_status,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.50) AS median,
        quantile_cont(value, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS low,
        round(q3 + 1.5 * (q3 - q1), 6) AS high
    FROM numbers
    GROUP BY variable, customer_status
)
SELECT
    variable, customer_status, count(*) AS n, q1, median, q3,
    least(min(value) FILTER (value >= low), q1) AS whisker_low,
    greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN low AND high) AS n_outliers
FROM numbers JOIN boxes USING (variable, customer_status)
WHERE value IS NOT NULL
GROUP BY variable, customer_status, q1, median, q3
