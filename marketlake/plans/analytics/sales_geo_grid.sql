SELECT floor(2 * latitude)::INTEGER AS cell_lat, floor(2 * longitude)::INTEGER AS cell_lng,
       count(*) AS total_sales, count(DISTINCT order_id) AS order_count, sum(price) AS revenue,
       avg(freight) AS mean_freight
FROM finite_sales
JOIN each_order USING (order_id)
JOIN each_account USING (customer_id)
JOIN each_zip USING (zip_code)
GROUP BY cell_lat, cell_lng
