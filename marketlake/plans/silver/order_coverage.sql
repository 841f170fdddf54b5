SELECT o.order_id, order_status, purchase_at, product_id, price_number AS price, payment_type,
       amount, i.order_id IS NOT NULL AS has_item, p.order_id IS NOT NULL AS has_payment
FROM order_rows o
LEFT JOIN item_rows i ON i.order_id = o.order_id
LEFT JOIN payment_rows p ON p.order_id = o.order_id
