SELECT product_id, weight_g, min(purchase_at) AS monitor_at,
       min(purchase_at) FILTER (velocity > 0.5) AS urgent_at
FROM (
    SELECT *, count(*) OVER (PARTITION BY product_id ORDER BY purchase_at) AS so_far,
           round(so_far * 1e6 / weight_g) / 1e6 AS velocity
    FROM timed_sales JOIN each_product USING (product_id)
)
WHERE velocity > 0.2
GROUP BY product_id, weight_g
