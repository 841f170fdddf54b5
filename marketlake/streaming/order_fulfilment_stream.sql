SELECT * EXCLUDE (is_canceled),
       CASE WHEN delivered_at IS NOT NULL THEN 'DELIVERED'
            WHEN shipped_at IS NOT NULL THEN 'IN_TRANSIT'
            WHEN is_canceled THEN 'CANCELED'
            WHEN ship_by < '2026-01-01' THEN 'OVERDUE' ELSE 'WAITING' END AS fulfilment_state
FROM (
    SELECT order_id, min(purchase_at) AS purchase_at, min(ship_by) AS ship_by,
           min(make_timestamp(epoch_us(shipped_at))) AS shipped_at,
           min(make_timestamp(epoch_us(delivered_at))) AS delivered_at,
           bool_or(order_status = 'canceled') AS is_canceled
    FROM (FROM order_rows UNION ALL BY NAME FROM item_rows UNION ALL BY NAME FROM shipments)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
