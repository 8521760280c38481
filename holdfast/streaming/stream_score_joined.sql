WITH terms AS (
    SELECT threshold, intercept, unnest(terms, recursive := true)
    FROM saved_models
    WHERE model_version = (SELECT max(model_version) FROM saved_models)
), joined AS (
    SELECT DISTINCT * FROM customer_updates
    WHERE customer_status = 'Joined' AND monthly_charge >= 0 AND NOT isnan(monthly_charge)
        AND age IS NOT NULL AND number_of_referrals IS NOT NULL AND tenure_in_months IS NOT NULL
), cells AS (
    SELECT update_id, variable AS source_column, coalesce(value, CASE
        WHEN variable = 'value_deal' THEN 'No Deal'
        WHEN variable = 'multiple_lines' THEN 'No Phone Service'
        WHEN variable SIMILAR TO 'internet_type|(online|device|premium|streaming|unlimited)_.*'
            THEN 'No Internet Service'
    END) AS value
    FROM (SELECT update_id, COLUMNS(* EXCLUDE (update_id))::VARCHAR FROM joined)
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (update_id))))
), inputs AS (
    SELECT *, if(category IS NULL, try_cast(value AS DOUBLE), if(value = category, 1, 0)) AS x
    FROM cells JOIN terms USING (source_column)
), scores AS (
    SELECT update_id, threshold, 1 / (1 + exp(-intercept - sum(coefficient * (x - mean) / scale))) AS score
    FROM inputs
    GROUP BY update_id, threshold, intercept
)
SELECT
    update_id,
    customer_id,
    score AS churn_risk_score,
    CASE WHEN score >= 0.60 THEN 'High' WHEN score >= threshold THEN 'Medium' ELSE 'Low' END AS risk_tier,
    (score >= threshold)::INTEGER AS predicted_churn
FROM scores JOIN joined USING (update_id)
