WITH dated (event, order_id, event_id, event_at) AS (
    SELECT 'SHIPPING_DEADLINE', order_id, order_item_id, ship_by FROM item_rows
    UNION ALL
    SELECT 'REVIEW', order_id, review_id,
           TRY_CAST(left(trim(review_creation_date), 26) AS TIMESTAMP)
    FROM raw_reviews
    WHERE review_id IS NOT NULL AND regexp_full_match(review_creation_date, '$time')
)
SELECT dated.*, purchase_at
FROM dated JOIN each_order USING (order_id)
WHERE event_at::DATE < purchase_at::DATE
