WITH counted AS (
    SELECT
        model_name,
        count(*) FILTER (churn_flag = 0 AND score <= 0.5) AS "Stayed Stayed",
        count(*) FILTER (churn_flag = 0 AND score > 0.5) AS "Stayed Churn",
        count(*) FILTER (churn_flag = 1 AND score <= 0.5) AS "Churn Stayed",
        count(*) FILTER (churn_flag = 1 AND score > 0.5) AS "Churn Churn"
    FROM holdout_scores
    WHERE churn_flag IN (0, 1) AND NOT isnan(score)
    GROUP BY ALL
)
SELECT model_name, split_part(cell, ' ', 1) AS actual, split_part(cell, ' ', 2) AS predicted, customers
FROM counted UNPIVOT (customers FOR cell IN (COLUMNS(* EXCLUDE (model_name))))
