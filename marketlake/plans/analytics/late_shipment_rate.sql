WITH judged AS (
    SELECT seller_id, order_id, shipped > epoch_us(ship_by) AS is_late
    FROM item_rows LEFT JOIN (
        SELECT order_id, min(epoch_us(shipped_at)) AS shipped FROM shipments GROUP BY order_id
    ) USING (order_id)
    WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
)
SELECT * REPLACE (coalesce(ratings, 0) AS ratings)
FROM (
    SELECT seller_id, count(*) AS item_rows, count(is_late) AS judged_rows,
           count(*) FILTER (is_late) AS late_rows, avg(is_late::INT) AS late_share
    FROM judged
    GROUP BY seller_id
) LEFT JOIN (
    SELECT seller_id, count(*) AS ratings, avg(score) AS mean_score,
           avg(score) FILTER (was_late) AS late_mean_score
    FROM (SELECT seller_id, order_id, bool_or(is_late) AS was_late FROM judged GROUP BY ALL)
    JOIN each_rating USING (order_id)
    GROUP BY seller_id
) USING (seller_id)
