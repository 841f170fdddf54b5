SELECT product_id, old_status, new_status
FROM (
    SELECT product_id,
           CASE WHEN max(sales_velocity) > 0.5 THEN 'URGENTE'
                WHEN max(sales_velocity) > 0.2 THEN 'MONITORIZAR' ELSE 'ESTABLE' END AS old_status
    FROM gold_velocities
    GROUP BY product_id
) FULL JOIN (
    SELECT product_id, arg_max(reorder_status, sales_velocity) AS new_status
    FROM current_statuses
    GROUP BY product_id
) USING (product_id)
WHERE old_status IS DISTINCT FROM new_status
