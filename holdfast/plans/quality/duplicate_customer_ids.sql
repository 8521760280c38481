WITH versions AS (
    SELECT customer_id, count(*) AS n_versions FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM customer_data) GROUP BY ALL
)
SELECT customer_id, count(*) AS n_rows, n_versions, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM customer_data JOIN versions USING (customer_id)
GROUP BY ALL
HAVING count(*) > 1
