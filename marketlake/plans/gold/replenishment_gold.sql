SELECT product_id, weight_g, total_sales, sales_velocity,
       CASE WHEN sales_velocity > 0.5 THEN 'URGENTE'
            WHEN sales_velocity > 0.2 THEN 'MONITORIZAR' ELSE 'ESTABLE' END AS reorder_status,
       TIMESTAMP '2026-03-17 06:00:00' AS processing_timestamp
FROM gold_velocities
