SELECT (SELECT count(*) FROM order_rows) AS total_orders,
       (SELECT count(*) FROM item_rows) AS total_items,
       (SELECT count(*) FROM payment_rows) AS total_payments
