SELECT coalesce(carrier, 'unknown') AS carrier,
       coalesce(customer_state, 'unknown') AS customer_state, count(*) AS parcels,
       count(*) - count(delivered_at) AS undelivered, count(*) FILTER (days >= 0) AS timed_parcels,
       quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
       quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM (SELECT *, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 86400e6 AS days FROM shipments)
LEFT JOIN each_order USING (order_id) LEFT JOIN each_account USING (customer_id)
GROUP BY 1, 2
