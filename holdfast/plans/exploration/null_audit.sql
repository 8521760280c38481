SELECT count(*) - count(COLUMNS('.+')) AS "\0_null_count"
FROM (SELECT * EXCLUDE (row_no) FROM customer_data)
