WITH charged AS (
    SELECT customer_status, nullif(total_charges, 'NaN') AS total
    FROM customer_data
    WHERE monthly_charge >= 0 AND NOT isnan(monthly_charge)
), joined AS (
    SELECT quantile_cont(total, 0.95) AS cutoff FROM charged WHERE customer_status = 'Joined'
), known AS (
    SELECT (customer_status = 'Churned')::INTEGER AS churned, total <= (FROM joined) AS is_low
    FROM charged
    WHERE customer_status IN ('Stayed', 'Churned')
)
SELECT
    (FROM joined) AS cutoff,
    count(*) AS n_known,
    count(*) FILTER (is_low) AS n_low,
    n_low / nullif(n_known, 0) AS low_share,
    avg(churned) FILTER (is_low) AS churn_rate_low,
    avg(churned) AS churn_rate_overall
FROM known
