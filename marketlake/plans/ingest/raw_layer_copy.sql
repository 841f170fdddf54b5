SELECT table_name, column_name, count(c.table_name) AS row_count,
       count(c.table_name) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
       coalesce(sum(length(cell)), 0)::BIGINT AS total_chars
FROM information_schema.columns LEFT JOIN raw_cells c USING (table_name, column_name)
WHERE table_name IN ('raw_orders', 'raw_items', 'raw_payments')
GROUP BY 1, 2
