WITH scores AS (
    SELECT customer_id, max(nullif(churn_risk_score, 'NaN')) AS churn_risk_score FROM customer_scores GROUP BY ALL
), last_records AS (
    FROM customer_data QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
)
SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY churn_risk_score DESC, customer_id))::INTEGER AS rank,
    customer_id, churn_risk_score, contract, monthly_charge
FROM scores JOIN last_records USING (customer_id)
WHERE customer_status = 'Joined' AND churn_risk_score >= 0.255
QUALIFY rank <= 100
