WITH changes AS (
    SELECT *, if(op = 'DELETE', [], [product_category_name, product_weight_g]) AS state,
           make_timestamp(epoch_us(changed_at)) AS valid_from
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, seq ORDER BY delivery_id DESC) = 1
), effective AS (
    SELECT * FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY seq)
)
SELECT product_id, seq, product_category_name, product_weight_g, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY seq) AS valid_to,
       valid_to IS NULL AS is_current
FROM effective
QUALIFY op <> 'DELETE'
