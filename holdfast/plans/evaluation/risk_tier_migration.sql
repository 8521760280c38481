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
), scores AS (
    SELECT row_no, threshold, 1 / (1 + exp(-intercept - sum(coefficient * (x - mean) / scale))) AS score
    FROM inputs
    GROUP BY row_no, threshold, intercept
), deployed AS (
    SELECT
        customer_id,
        CASE WHEN max(score) >= 0.60 THEN 'High' WHEN max(score) >= threshold THEN 'Medium' ELSE 'Low' END
            AS deployed_tier
    FROM scores JOIN customers USING (row_no)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, threshold
), uploaded AS (
    SELECT customer_id, risk_tier AS uploaded_tier
    FROM customer_scores
    WHERE customer_id IS NOT NULL AND NOT isnan(churn_risk_score)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY churn_risk_score DESC, risk_tier DESC NULLS LAST) = 1
)
SELECT uploaded_tier, deployed_tier, count(*) AS n_customers
FROM uploaded FULL JOIN deployed USING (customer_id)
GROUP BY ALL
