SELECT
    variable,
    value,
    count(value) AS total_count,
    100 * count(value) / (SELECT count(*) FROM customer_data) AS percentage,
    (row_number() OVER (PARTITION BY variable ORDER BY count(value) DESC, value))::INTEGER AS rank
FROM customer_data UNPIVOT INCLUDE NULLS (value FOR variable IN (gender, contract, state))
GROUP BY variable, value
