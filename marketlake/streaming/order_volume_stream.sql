SELECT time_bucket(INTERVAL 6 HOURS, purchase_at) - to_hours(6 * step) AS window_start,
       window_start + INTERVAL 24 HOURS AS window_end, count(*) AS order_events,
       count(*) FILTER (order_status = 'canceled') AS canceled_events
FROM (SELECT DISTINCT order_id, purchase_at, order_status FROM order_rows), range(4) steps (step)
WHERE order_id IS NOT NULL AND purchase_at IS NOT NULL
GROUP BY window_start
