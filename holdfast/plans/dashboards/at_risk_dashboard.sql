WITH at_risk AS (
    SELECT
        *,
        'all' AS "all",
        CASE WHEN age < 20 THEN '<20' WHEN age < 35 THEN '20-35' WHEN age < 50 THEN '35-50' ELSE '>50' END AS age_group,
        CASE
            WHEN tenure_in_months < 6 THEN '<6 Months' WHEN tenure_in_months < 12 THEN '6-12 Months'
            WHEN tenure_in_months < 18 THEN '12-18 Months' WHEN tenure_in_months < 24 THEN '18-24 Months'
            ELSE '>=24 Months'
        END AS tenure_group
    FROM customer_scores JOIN customer_data USING (customer_id)
)
SELECT
    dimension,
    value,
    count(*) AS n_scored,
    count(*) FILTER (predicted_churn = 1) AS n_predicted,
    avg(nullif(churn_risk_score, 'NaN')) AS mean_score,
    coalesce(sum(nullif(monthly_charge, 'NaN')) FILTER (predicted_churn = 1), 0) AS monthly_charge_at_risk
FROM at_risk UNPIVOT INCLUDE NULLS (value FOR dimension IN (
    "all", risk_tier, gender, state, contract, age_group, tenure_group
))
GROUP BY dimension, value
