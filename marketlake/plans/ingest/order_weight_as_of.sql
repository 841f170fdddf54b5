WITH lines AS (
    SELECT order_id, purchase_at, product_id, count(*) AS units
    FROM raw_items JOIN each_order USING (order_id)
    WHERE purchase_at IS NOT NULL
    GROUP BY ALL
), weighed AS (
    SELECT l.*, TRY_CAST(trim(c.product_weight_g) AS DOUBLE) AS changed_weight,
           CASE WHEN c.op IS NULL THEN p.weight_g
                WHEN c.op <> 'DELETE' AND changed_weight > 0 AND isfinite(changed_weight)
                 AND regexp_full_match(c.product_weight_g, '$number') THEN changed_weight
           END AS weight
    FROM lines l
    LEFT JOIN each_product p ON p.product_id = l.product_id
    LEFT JOIN product_changes c
      ON c.product_id = l.product_id AND epoch_us(c.changed_at) <= epoch_us(l.purchase_at)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY l.order_id, l.product_id ORDER BY seq DESC, delivery_id DESC)
)
SELECT order_id, purchase_at, sum(units)::BIGINT AS item_rows,
       sum(if(weight IS NULL, 0, units))::BIGINT AS weighed_rows,
       sum(units * weight) AS total_weight_g
FROM weighed
GROUP BY order_id, purchase_at
