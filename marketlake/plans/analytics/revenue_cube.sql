SELECT grouping(month_start, customer_state, product_category_name)::INTEGER AS rolled_up,
       month_start, customer_state, product_category_name, count(*) AS total_sales,
       count(DISTINCT order_id) AS order_count, sum(price) AS revenue
FROM finite_sales
LEFT JOIN each_order USING (order_id)
LEFT JOIN each_account USING (customer_id)
LEFT JOIN each_product USING (product_id)
GROUP BY CUBE (month_start, customer_state, product_category_name)
HAVING count(*) > 0
