SELECT row_number() OVER (
           ORDER BY price_number + freight DESC, order_id NULLS LAST, order_item_id NULLS LAST
       )::INTEGER AS total_rank,
       order_id, order_item_id, price_number + freight AS item_total
FROM item_rows
WHERE isfinite(price_number) AND isfinite(freight)
QUALIFY total_rank <= 5
