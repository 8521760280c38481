WITH marked AS (
    SELECT
        row_no,
        if(age IS NULL OR isnan(age), 'missing', 'complete') AS is_na,
        row_number() OVER (ORDER BY row_no) - row_number() OVER (PARTITION BY is_na ORDER BY row_no) AS run
    FROM intake_forms
)
SELECT row_number() OVER (ORDER BY min(row_no)) AS run_no, min(row_no) AS first_row_no, count(*) AS run_length, is_na
FROM marked
GROUP BY is_na, run
