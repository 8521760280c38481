WITH split AS (
    SELECT
        *,
        line = '' OR starts_with(line, 'Customer_ID,') AS skipped,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){32}') AS sound
    FROM customer_csv
), judged AS (
    SELECT *, list_min(
        [i FOR i IN [3, 6, 7] IF NOT fields[i] SIMILAR TO '-?[0-9]+'
            OR fields[i] IS NOT NULL AND try_cast(fields[i] AS INTEGER) IS NULL]
        || [i FOR i IN range(24, 30) IF NOT fields[i] SIMILAR TO '-?[0-9]+(\.[0-9]+)?']
    ) AS first_bad_number
    FROM split
), outcomes AS (
    SELECT *, NOT skipped AND sound AND first_bad_number IS NULL AS loaded FROM judged
)
SELECT
    file_name,
    count(*) FILTER (loaded) AS n_loaded,
    count(*) FILTER (NOT loaded AND NOT skipped) AS n_rejected,
    count(*) FILTER (skipped) AS n_skipped,
    count(*) FILTER (loaded AND try_cast(fields[24] AS DOUBLE) < 0) AS n_negative_charge
FROM outcomes
GROUP BY ALL
