SELECT order_id, order_item_id AS item_number, product_id, seller_id, price_number AS price,
       freight, ship_by,
       CASE WHEN order_id IS NULL THEN 'NO_ORDER_ID' WHEN product_id IS NULL THEN 'NO_PRODUCT_ID'
            WHEN price_number IS NULL THEN 'BAD_PRICE' END AS reject_reason
FROM item_rows
