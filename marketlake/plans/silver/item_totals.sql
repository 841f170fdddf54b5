SELECT order_id, order_item_id, product_id, price_number AS price, freight,
       price_number + freight AS item_total
FROM item_rows
