SELECT order_id, order_item_id, product_id, seller_id, price_number AS price, freight, ship_by
FROM item_rows
WHERE order_id NOT IN (SELECT order_id FROM raw_orders)
