SELECT product_id, weight_g, total_sales, sales_velocity,
       CASE WHEN sales_velocity > 0.5 THEN 'URGENTE'
            WHEN sales_velocity > 0.2 THEN 'MONITORIZAR' ELSE 'ESTABLE' END AS reorder_status
FROM gold_velocities
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY weight_g) = 1
