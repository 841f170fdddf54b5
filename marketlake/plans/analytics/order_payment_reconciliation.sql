WITH amounts (order_id, kind, cents) AS (
    SELECT order_id, 'price', price_cents FROM item_rows
    UNION ALL
    SELECT order_id, 'freight', freight_cents FROM item_rows
    UNION ALL
    SELECT order_id, 'payment', cents FROM payment_rows
)
SELECT order_id, count(*) FILTER (kind = 'price') AS item_rows,
       count(*) FILTER (kind = 'payment') AS payment_rows,
       coalesce(sum(cents) FILTER (kind <> 'payment'), 0)::BIGINT AS due_cents,
       coalesce(sum(cents) FILTER (kind = 'payment'), 0)::BIGINT AS paid_cents,
       CASE WHEN item_rows = 0 THEN 'NO_ITEMS' WHEN payment_rows = 0 THEN 'NO_PAYMENT'
            WHEN count(cents) < count(*) THEN 'UNREADABLE'
            WHEN paid_cents < due_cents THEN 'UNDERPAID'
            WHEN paid_cents > due_cents THEN 'OVERPAID' ELSE 'MATCHED' END AS verdict
FROM amounts
WHERE order_id IS NOT NULL
GROUP BY order_id
