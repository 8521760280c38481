SELECT
    customer_id, churn_risk_score, risk_tier, predicted_churn,
    CASE
        WHEN churn_risk_score < 0.1 THEN '0.0-0.1'
        WHEN churn_risk_score < 0.2 THEN '0.1-0.2'
        WHEN churn_risk_score < 0.3 THEN '0.2-0.3'
        WHEN churn_risk_score < 0.4 THEN '0.3-0.4'
        WHEN churn_risk_score < 0.5 THEN '0.4-0.5'
        WHEN churn_risk_score < 0.6 THEN '0.5-0.6'
        WHEN churn_risk_score < 0.7 THEN '0.6-0.7'
        WHEN churn_risk_score < 0.8 THEN '0.7-0.8'
        WHEN churn_risk_score < 0.9 THEN '0.8-0.9'
        ELSE '0.9-1.0'
    END AS score_band,
    gender, age,
    CASE WHEN age < 20 THEN '<20' WHEN age < 35 THEN '20-35' WHEN age < 50 THEN '35-50' ELSE '>50' END AS age_group,
    state, tenure_in_months,
    CASE
        WHEN tenure_in_months < 6 THEN '<6 Months' WHEN tenure_in_months < 12 THEN '6-12 Months'
        WHEN tenure_in_months < 18 THEN '12-18 Months' WHEN tenure_in_months < 24 THEN '18-24 Months'
        ELSE '>=24 Months'
    END AS tenure_group,
    contract, payment_method, internet_type, value_deal, number_of_referrals, monthly_charge, total_revenue,
    total_refunds, monthly_charge < 0 AS has_negative_monthly_charge
FROM customer_scores JOIN customer_data USING (customer_id)
