SELECT order_id, payment_type, amount FROM payment_rows
