WITH counted AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM raw_cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_')
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(regexp_full_match(cell, ' *'), n, 0))::BIGINT AS blank_count,
       count(cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(if(cell IS NULL, 0, n)) AS top_count
FROM counted
GROUP BY table_name, column_name
