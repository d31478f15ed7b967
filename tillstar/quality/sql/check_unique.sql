SELECT table_name, column_name, value, count(*) AS occurrences
FROM {checked_values}
WHERE is_key AND value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
