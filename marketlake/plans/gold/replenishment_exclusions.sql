SELECT product_id,
       CASE WHEN weighed IS NULL THEN 'NOT_IN_CATALOG' WHEN weighed = 0 THEN 'NO_WEIGHT'
            ELSE 'NEVER_SOLD' END AS reason,
       coalesce(total_sales, 0) AS total_sales
FROM (
    SELECT product_id, count(*) FILTER (weight_g > 0 AND NOT isnan(weight_g)) AS weighed
    FROM product_rows
    GROUP BY product_id
) FULL JOIN sales_counts USING (product_id)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM gold_velocities)
