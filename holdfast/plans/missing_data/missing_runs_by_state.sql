WITH marked AS (
    SELECT
        state,
        row_no,
        if(value_deal IS NULL, 'missing', 'complete') AS is_na,
        row_number() OVER (PARTITION BY state ORDER BY row_no)
            - row_number() OVER (PARTITION BY state, is_na ORDER BY row_no) AS run
    FROM customer_data
), runs AS (
    SELECT state, is_na, min(row_no) AS first_row_no, count(*) AS run_length FROM marked GROUP BY state, is_na, run
)
SELECT
    state,
    is_na,
    count(*) AS n_runs,
    sum(run_length)::BIGINT AS n_rows,
    max(run_length) AS longest_run,
    first(first_row_no ORDER BY run_length DESC, first_row_no) AS longest_first_row_no
FROM runs
GROUP BY ALL
