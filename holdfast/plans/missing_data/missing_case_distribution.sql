WITH gaps AS (
    SELECT row_no, variable, is_gap
    FROM (
        SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL
            OR (typeof(COLUMNS(* EXCLUDE (row_no))) = 'DOUBLE' AND COLUMNS(* EXCLUDE (row_no))::VARCHAR LIKE '%nan')
        FROM customer_data
    ) UNPIVOT (is_gap FOR variable IN (COLUMNS(* EXCLUDE (row_no))))
), cases AS (
    SELECT row_no, count(*) FILTER (is_gap) AS n FROM gaps GROUP BY row_no
), bins AS (
    SELECT unnest(generate_series(min(n), max(n))) AS n FROM cases
)
SELECT n::INTEGER AS n_missing_in_case, count(row_no) AS n_cases, 100 * n_cases / sum(n_cases) OVER () AS pct_cases
FROM bins LEFT JOIN cases USING (n)
GROUP BY n
