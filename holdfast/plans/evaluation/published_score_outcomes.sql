WITH scores AS (
    SELECT customer_id, max(churn_risk_score) AS score
    FROM customer_scores
    WHERE NOT isnan(churn_risk_score)
    GROUP BY ALL
), extract_rows AS (
    SELECT customer_id, customer_status
    FROM customer_data
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no DESC) = 1
), outcomes AS (
    SELECT customer_id, CASE customer_status WHEN 'Churned' THEN 1 WHEN 'Stayed' THEN 0 END AS churned
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), followed AS (
    SELECT score, churned
    FROM scores JOIN extract_rows USING (customer_id) LEFT JOIN outcomes USING (customer_id)
    WHERE customer_status = 'Joined'
), tiers (risk_tier, low, high) AS (
    VALUES ('High', 0.60, 2), ('Medium', 0.255, 0.60), ('Low', 0, 0.255), ('All', 0, 2)
)
SELECT
    risk_tier,
    count(score) AS n_scored,
    count(score) - count(churned) AS n_pending,
    count(*) FILTER (churned = 0) AS n_stayed,
    count(*) FILTER (churned = 1) AS n_churned,
    avg(score) FILTER (churned IS NOT NULL) AS mean_score,
    avg(churned) AS churn_rate,
    count(*) FILTER (churned = 1) / (SELECT nullif(sum(churned), 0) FROM followed) AS share_of_churners
FROM tiers LEFT JOIN followed ON score >= low AND score < high
GROUP BY risk_tier
