SELECT month_start, count(*) AS item_rows, sum(price_cents)::BIGINT AS revenue_cents,
       sum(o * p)::BIGINT AS joined_rows, sum(price_cents * o * p)::BIGINT AS joined_revenue_cents
FROM item_rows
JOIN (
    SELECT order_id, count(*) AS o, date_trunc('month', min(purchase_at))::DATE AS month_start
    FROM order_rows
    WHERE order_status <> 'canceled'
    GROUP BY order_id
) USING (order_id)
JOIN (SELECT order_id, count(*) AS p FROM raw_payments GROUP BY order_id) USING (order_id)
WHERE price_cents IS NOT NULL AND month_start IS NOT NULL
GROUP BY month_start
