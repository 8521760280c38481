WITH base AS (
    SELECT *, (customer_status = 'Churned')::INTEGER AS churn_flag
    FROM customer_data
    WHERE customer_status IN ('Stayed', 'Churned') AND monthly_charge >= 0 AND NOT isnan(monthly_charge)
    -- A row without values keeps every cell of the matrix when the table is empty.
    UNION ALL BY NAME SELECT NULL AS row_no
), numbers AS (
    SELECT row_no, variable, nullif(value::DOUBLE, 'NaN') AS value
    FROM base UNPIVOT INCLUDE NULLS (value FOR variable IN (
        age, number_of_referrals, tenure_in_months, monthly_charge, total_charges, total_refunds,
        total_extra_data_charges, total_long_distance_charges, total_revenue, churn_flag
    ))
)
SELECT
    a.variable AS variable_a,
    b.variable AS variable_b,
    count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM numbers a JOIN numbers b ON a.row_no IS NOT DISTINCT FROM b.row_no
GROUP BY ALL
