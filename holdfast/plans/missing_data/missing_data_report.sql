WITH forms AS (
    SELECT
        list_count([
            customer_id, nullif(age, 'NaN')::VARCHAR, nullif(monthly_charge, 'NaN')::VARCHAR, contract_type,
            churned::VARCHAR
        ]) AS present,
        len([text FOR text IN [customer_id, contract_type] IF text IN ('Unknown', 'N/A', '')])
            + len([amount FOR amount IN [age, monthly_charge] IF amount = -99]) AS coded
    FROM intake_forms
)
SELECT
    count(*) AS n_cases,
    5 AS n_variables,
    coalesce(sum(5 - present), 0)::BIGINT AS n_missing,
    coalesce(sum(present), 0)::BIGINT AS n_complete,
    count(*) FILTER (present = 5) AS n_complete_cases,
    coalesce(sum(coded), 0)::BIGINT AS n_coded
FROM forms
