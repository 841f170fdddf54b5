SELECT * REPLACE (coalesce(ratings, 0) AS ratings)
FROM (
    SELECT seller_id, count(*) AS total_sales, sum(price) AS revenue,
           count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
           count(DISTINCT order_id) FILTER (order_id IN (
               SELECT order_id FROM raw_orders WHERE order_status = 'canceled')) AS canceled_orders
    FROM finite_sales
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
) LEFT JOIN (
    SELECT seller_id, count(*) AS ratings, avg(score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM finite_sales) JOIN each_rating USING (order_id)
    GROUP BY seller_id
) USING (seller_id)
