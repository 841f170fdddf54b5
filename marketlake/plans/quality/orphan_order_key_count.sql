SELECT count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_order_ids,
       (SELECT count(*) - count(order_id) FROM raw_orders) AS null_parent_keys
FROM raw_items
WHERE order_id NOT IN (SELECT order_id FROM raw_orders)
