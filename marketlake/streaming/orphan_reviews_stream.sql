SELECT order_id, count(*) AS review_rows, min(review_id) AS first_review_id
FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY order_id
