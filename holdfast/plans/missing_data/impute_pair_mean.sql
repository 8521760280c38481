WITH forms AS (
    SELECT row_no, nullif(age, 'NaN') AS years, nullif(monthly_charge, 'NaN') AS charge FROM intake_forms
)
SELECT
    row_no,
    coalesce(years, avg(years) OVER ()) AS age,
    coalesce(charge, avg(charge) OVER ()) AS monthly_charge,
    years IS NULL OR charge IS NULL AS imputed
FROM forms
