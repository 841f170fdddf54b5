SELECT order_id, order_item_id, product_id, seller_id, price, customer_id, order_status,
       purchase_at, customer_state, product_category_name, listed_weight_g AS weight_g,
       order_paid, order_score
FROM finite_sales
LEFT JOIN each_order USING (order_id)
LEFT JOIN each_account USING (customer_id)
LEFT JOIN each_product USING (product_id)
LEFT JOIN (
    SELECT order_id, sum(amount) AS order_paid FROM payment_rows WHERE isfinite(amount) GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, avg(score) AS order_score FROM scored_rows GROUP BY ALL
) USING (order_id)
