WITH terms AS (
    SELECT model_version, threshold, intercept, unnest(terms, recursive := true) FROM saved_models
), customers AS (
    FROM customer_data
    WHERE customer_status IN ('Stayed', 'Churned') AND monthly_charge >= 0 AND NOT isnan(monthly_charge)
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
    SELECT
        model_version, threshold, row_no,
        1 / (1 + exp(-intercept - sum(coefficient * (x - mean) / scale ORDER BY feature))) AS score
    FROM inputs
    GROUP BY model_version, threshold, intercept, row_no
), ranked AS (
    SELECT
        model_version,
        threshold,
        (customer_status = 'Churned')::INTEGER AS churned,
        (score >= threshold)::INTEGER AS flagged,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scores JOIN customers USING (row_no)
    WINDOW rising AS (PARTITION BY model_version ORDER BY score)
)
SELECT
    model_version,
    threshold,
    avg((churned = flagged)::INTEGER) AS accuracy,
    sum(churned * flagged) / greatest(sum(flagged), 1) AS "precision",
    sum(churned * flagged) / greatest(sum(churned), 1) AS recall,
    2 * sum(churned * flagged) / greatest(sum(churned + flagged), 1) AS f1,
    (avg(mid_rank) FILTER (churned = 1) - (sum(churned) + 1) / 2) / nullif(sum(1 - churned), 0) AS roc_auc
FROM ranked
GROUP BY ALL
