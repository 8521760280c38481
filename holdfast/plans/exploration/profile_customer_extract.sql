WITH gaps AS (
    SELECT row_no, variable, is_gap
    FROM (
        SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL
            OR (typeof(COLUMNS(* EXCLUDE (row_no))) = 'DOUBLE' AND COLUMNS(* EXCLUDE (row_no))::VARCHAR LIKE '%nan')
        FROM customer_data
    ) UNPIVOT (is_gap FOR variable IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT 'status' AS section, customer_status AS item, count(*) AS n, 100 * n / sum(n) OVER () AS pct
FROM customer_data WHERE customer_status IS NOT NULL GROUP BY customer_status
UNION ALL SELECT 'shape', 'rows', count(*), NULL FROM customer_data
UNION ALL VALUES
    ('shape', 'columns', 32, NULL), ('type', 'string', 23, NULL), ('type', 'int', 3, NULL), ('type', 'double', 6, NULL)
UNION ALL SELECT 'missing', variable, count(*), NULL FROM gaps WHERE is_gap GROUP BY variable
UNION ALL SELECT 'base', 'modelable', count(*), NULL FROM customer_data WHERE customer_status IN ('Stayed', 'Churned')
UNION ALL SELECT 'base', 'scoring', count(*), NULL FROM customer_data WHERE customer_status = 'Joined'
UNION ALL SELECT 'duplicates', 'customer_id', count(*) - count(DISTINCT [customer_id]), NULL FROM customer_data
