SELECT child_table, child_column, parent_table, count(c.table_name) AS child_rows,
       count(c.table_name) - count(c.cell) AS null_keys,
       count(c.cell) FILTER (p.cell IS NULL) AS orphan_rows,
       count(DISTINCT c.cell) FILTER (p.cell IS NULL) AS orphan_keys, orphan_rows = 0 AS passed
FROM foreign_keys
LEFT JOIN raw_cells c ON c.table_name = child_table AND c.column_name = child_column
LEFT JOIN parent_keys p
  ON p.table_name = parent_table AND p.column_name = parent_column AND p.cell = c.cell
GROUP BY child_table, child_column, parent_table
