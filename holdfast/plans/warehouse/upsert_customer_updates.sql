SELECT * EXCLUDE (row_no, changed_at, update_id), update_id AS last_update_id
FROM (FROM customer_data UNION ALL BY NAME FROM customer_updates)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC, row_no DESC
) = 1
