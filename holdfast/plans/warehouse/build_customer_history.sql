WITH records AS (
    (
        SELECT * EXCLUDE (row_no), NULL::BIGINT AS update_id, NULL::TIMESTAMP AS valid_from
        FROM customer_data
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no DESC) = 1
    ) UNION ALL (
        SELECT * EXCLUDE (update_id, changed_at), update_id, changed_at
        FROM customer_updates
        QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
    )
), packed AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (update_id, valid_from))) AS record
    FROM records
    WHERE customer_id IS NOT NULL
), changes AS (
    SELECT * EXCLUDE (record)
    FROM packed
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    * EXCLUDE (update_id, valid_from),
    (row_number() OVER in_order)::INTEGER AS version,
    update_id,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    (lead(valid_from) OVER in_order) IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
