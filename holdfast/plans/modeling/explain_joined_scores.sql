WITH terms AS (
    SELECT threshold, intercept, unnest(terms, recursive := true)
    FROM saved_models
    WHERE model_version = (SELECT max(model_version) FROM saved_models)
), customers AS (
    FROM customer_data
    WHERE customer_status = 'Joined' AND monthly_charge >= 0 AND NOT isnan(monthly_charge)
        AND age IS NOT NULL AND number_of_referrals IS NOT NULL AND tenure_in_months IS NOT NULL
), cells AS (
    SELECT row_no, variable AS source_column, coalesce(value, CASE
        WHEN variable = 'value_deal' THEN 'No Deal'
        WHEN variable = 'multiple_lines' THEN 'No Phone Service'
        WHEN variable SIMILAR TO 'internet_type|(online|device|premium|streaming|unlimited)_.*'
            THEN 'No Internet Service'
    END) AS value
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (row_no))))
), inputs AS (
    SELECT *, if(category IS NULL, try_cast(value AS DOUBLE), if(value = category, 1, 0)) AS x
    FROM cells JOIN terms USING (source_column)
)
SELECT
    row_no,
    customer_id,
    (row_number() OVER (PARTITION BY row_no ORDER BY round(effect, 9) DESC, source_column))::INTEGER AS rank,
    source_column AS variable,
    effect
FROM (SELECT row_no, source_column, sum(coefficient * (x - mean) / scale) AS effect FROM inputs GROUP BY ALL)
JOIN customers USING (row_no)
QUALIFY rank <= 3 AND effect > 0
