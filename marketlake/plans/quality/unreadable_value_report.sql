SELECT table_name, column_name, raw_value, count(*) AS occurrences
FROM audited_cells
WHERE raw_value IS NOT NULL AND NOT is_readable
GROUP BY ALL
