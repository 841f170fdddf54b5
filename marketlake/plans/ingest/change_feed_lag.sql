WITH arrivals AS (
    SELECT 'product_changes' AS feed, [product_id] AS key, * FROM product_changes
    UNION ALL BY NAME
    SELECT 'item_changes' AS feed, [order_id, order_item_id] AS key, * FROM item_changes
), flagged AS (
    SELECT feed, make_timestamp(epoch_us(received_at))::DATE AS received_day,
           (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS lag_s,
           delivery_id > min(delivery_id) OVER (PARTITION BY feed, key, seq) AS is_repeat,
           seq < max(seq) OVER (PARTITION BY feed, key ORDER BY delivery_id) AS is_overtaken
    FROM arrivals
)
SELECT feed, received_day, count(*) AS deliveries, count(*) FILTER (is_repeat) AS redeliveries,
       count(*) FILTER (is_overtaken) AS out_of_order, median(lag_s) AS median_lag_s,
       max(lag_s) AS max_lag_s
FROM flagged
GROUP BY feed, received_day
