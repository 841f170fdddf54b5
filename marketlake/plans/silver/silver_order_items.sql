SELECT order_id, order_item_id AS item_number, product_id, seller_id, price, freight, ship_by
FROM clean_lines
