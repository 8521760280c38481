WITH charges AS (
    SELECT row_no, if(monthly_charge < 0, 'negative', 'non_negative') AS side, nullif(monthly_charge, 'NaN') AS charge
    FROM customer_data
)
SELECT
    side,
    count(row_no) AS n_rows,
    100 * n_rows / greatest((SELECT count(*) FROM charges), 1) AS pct_rows,
    count(charge) AS n_values,
    100 * avg((charge = trunc(charge))::INTEGER) AS pct_whole,
    min(charge) AS min_charge,
    max(charge) AS max_charge
FROM (VALUES ('negative'), ('non_negative')) sides (side) LEFT JOIN charges USING (side)
GROUP BY side
