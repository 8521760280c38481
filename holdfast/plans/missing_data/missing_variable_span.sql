WITH marked AS (
    SELECT (row_number() OVER (ORDER BY row_no) - 1) // 100 AS span_counter, nullif(age, 'NaN') AS age FROM intake_forms
)
SELECT
    span_counter,
    count(*) AS n_in_span,
    count(*) - count(age) AS n_missing,
    count(age) AS n_complete,
    100 * n_missing / n_in_span AS pct_missing,
    100 - pct_missing AS pct_complete
FROM marked
GROUP BY span_counter
