WITH gaps AS (
    SELECT row_no, variable, is_gap
    FROM (
        SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL
            OR (typeof(COLUMNS(* EXCLUDE (row_no))) = 'DOUBLE' AND COLUMNS(* EXCLUDE (row_no))::VARCHAR LIKE '%nan')
        FROM customer_data
    ) UNPIVOT (is_gap FOR variable IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT row_no, (count(*) FILTER (is_gap))::INTEGER AS n_missing, 100 * n_missing / 32 AS pct_missing
FROM gaps
GROUP BY row_no
