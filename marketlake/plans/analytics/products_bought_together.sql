WITH sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.n AS baskets_a, b.n AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING together >= 3
