WITH cells AS (
    SELECT 'customer_data' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_data) UNPIVOT (text FOR variable IN (COLUMNS(*)))
    UNION ALL
    SELECT 'intake_forms', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM intake_forms) UNPIVOT (text FOR variable IN (COLUMNS(*)))
), variables (table_name, variable, kind) AS (
    SELECT 'customer_data', column_name, column_type FROM (DESCRIBE customer_data)
    UNION ALL SELECT 'intake_forms', column_name, column_type FROM (DESCRIBE intake_forms)
)
SELECT
    table_name,
    variable,
    count(*) FILTER (if(kind = 'VARCHAR', text IN ('Unknown', 'N/A', ''), text IN ('-99', '-99.0'))) AS n,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(kind) END AS original_type
FROM variables LEFT JOIN cells USING (table_name, variable)
WHERE variable <> 'row_no'
GROUP BY table_name, variable, kind
