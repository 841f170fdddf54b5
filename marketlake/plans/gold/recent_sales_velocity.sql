SELECT product_id, weight_g, total_sales, previous_sales,
       round(total_sales * 1e6 / weight_g) / 1e6 AS sales_velocity,
       CASE WHEN sales_velocity > 0.5 THEN 'URGENTE'
            WHEN sales_velocity > 0.2 THEN 'MONITORIZAR' ELSE 'ESTABLE' END AS reorder_status
FROM each_product JOIN (
    SELECT product_id,
           count(*) FILTER (purchase_at >= DATE '2026-01-01' - 90) AS total_sales,
           count(*) FILTER (purchase_at < DATE '2026-01-01' - 90) AS previous_sales
    FROM timed_sales
    WHERE purchase_at >= DATE '2026-01-01' - 180 AND purchase_at < DATE '2026-01-01'
    GROUP BY product_id
) USING (product_id)
WHERE weight_g IS NOT NULL
