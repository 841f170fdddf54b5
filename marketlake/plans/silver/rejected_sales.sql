SELECT order_id, customer_id, order_status, order_purchase_timestamp, payment_type, payment_value,
       product_id, price, freight_value, unreadable_columns
FROM joined_sales
WHERE len(unreadable_columns) > 0
