WITH months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS m
    FROM timed_sales
), totals AS (
    SELECT product_id, m, count(*) AS total_sales
    FROM timed_sales JOIN months ON month_start <= m
    GROUP BY ALL
)
SELECT product_id, m AS month_start, weight_g, total_sales,
       round(total_sales * 1e6 / weight_g) / 1e6 AS sales_velocity,
       CASE WHEN sales_velocity > 0.5 THEN 'URGENTE'
            WHEN sales_velocity > 0.2 THEN 'MONITORIZAR' ELSE 'ESTABLE' END AS reorder_status
FROM totals JOIN each_product USING (product_id)
WHERE weight_g IS NOT NULL
