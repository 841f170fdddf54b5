SELECT order_id, customer_id, order_status, purchase_at FROM order_rows
