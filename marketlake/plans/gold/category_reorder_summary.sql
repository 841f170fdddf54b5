SELECT coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       count(*) FILTER (sales_velocity > 0.5) AS urgent_rows,
       count(*) FILTER (sales_velocity > 0.2 AND sales_velocity <= 0.5) AS monitor_rows,
       count(*) FILTER (sales_velocity <= 0.2) AS stable_rows,
       sum(total_sales)::BIGINT AS total_sales
FROM gold_velocities LEFT JOIN category_names USING (product_category_name)
GROUP BY category
