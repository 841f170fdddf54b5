WITH orphans AS (
    SELECT f.*, c.cell, count(*) AS child_rows
    FROM foreign_keys f
    JOIN raw_cells c ON c.table_name = child_table AND c.column_name = child_column
    ANTI JOIN parent_keys p
      ON p.table_name = parent_table AND p.column_name = parent_column AND p.cell = c.cell
    WHERE ltrim(trim(c.cell, ' '), '0') <> ''
    GROUP BY ALL
)
SELECT child_table, child_column, o.cell AS orphan_value, child_rows, count(*) AS candidates,
       min(p.cell) AS suggested_value
FROM orphans o
JOIN parent_keys p
  ON p.table_name = parent_table AND p.column_name = parent_column
 AND ltrim(lower(trim(p.cell, ' ')), '0') = ltrim(lower(trim(o.cell, ' ')), '0')
GROUP BY ALL
