WITH statuses AS (
    SELECT customer_status, count(customer_status) AS total_count, sum(nullif(total_revenue, 'NaN')) AS total_revenue
    FROM customer_data
    GROUP BY ALL
)
SELECT *, 100 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_percentage FROM statuses
