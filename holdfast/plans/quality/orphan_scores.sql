SELECT customer_id, count(*) AS n_rows, max(nullif(churn_risk_score, 'NaN')) AS max_score
FROM customer_scores ANTI JOIN customer_data USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
