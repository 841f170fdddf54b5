SELECT order_id, order_item_id, product_id, price,
       median(price) OVER (PARTITION BY product_id) AS median_price
FROM finite_sales
WHERE price > 0
QUALIFY price > 10 * median_price
