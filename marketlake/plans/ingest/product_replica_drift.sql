WITH compared AS (
    SELECT c.product_id, op, count(p.product_id) AS old_rows,
           bool_or(p.product_category_name IS DISTINCT FROM c.product_category_name) AS category,
           bool_or(p.product_weight_g IS DISTINCT FROM c.product_weight_g) AS weight
    FROM last_product_changes c LEFT JOIN raw_products p ON p.product_id = c.product_id
    GROUP BY ALL
)
SELECT product_id,
       CASE WHEN op = 'DELETE' THEN if(old_rows > 0, 'REMOVED', NULL)
            WHEN old_rows = 0 THEN 'ADDED' WHEN category OR weight THEN 'CHANGED' END AS drift,
       old_rows,
       if(drift = 'CHANGED', category, NULL) AS category_changed,
       if(drift = 'CHANGED', weight, NULL) AS weight_changed
FROM compared
WHERE drift IS NOT NULL
