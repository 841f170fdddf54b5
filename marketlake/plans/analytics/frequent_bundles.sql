WITH common AS (
    SELECT * FROM basket_members QUALIFY count(*) OVER (PARTITION BY product_id) >= 5
), threes AS (
    SELECT a.order_id, a.product_id AS product_1, b.product_id AS product_2,
           c.product_id AS product_3
    FROM common a
    JOIN common b ON b.order_id = a.order_id AND b.product_id > a.product_id
    JOIN common c ON c.order_id = a.order_id AND c.product_id > b.product_id
), bundles AS (
    SELECT *, NULL AS product_4 FROM threes
    UNION ALL
    SELECT t.*, d.product_id
    FROM threes t JOIN common d ON d.order_id = t.order_id AND d.product_id > t.product_3
)
SELECT product_1, product_2, product_3, product_4, count(*) AS baskets
FROM bundles
GROUP BY ALL
HAVING count(*) >= 5
