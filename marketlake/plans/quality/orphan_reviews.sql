SELECT review_id, order_id
FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
