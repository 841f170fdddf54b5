WITH keyed (table_name, id, line, content) AS (
    SELECT 'raw_orders', order_id, '', [*COLUMNS(*)] FROM raw_orders
    UNION ALL
    SELECT 'raw_items', order_id, order_item_id, [*COLUMNS(*)] FROM raw_items
    UNION ALL
    SELECT 'raw_products', product_id, '', [*COLUMNS(*)] FROM raw_products
    UNION ALL
    SELECT 'raw_customers', customer_id, '', [*COLUMNS(*)] FROM raw_customers
    UNION ALL
    SELECT 'raw_reviews', review_id, '', [*COLUMNS(*)] FROM raw_reviews
), per_key AS (
    SELECT table_name, id IS NOT NULL AND line IS NOT NULL AS is_key, count(*) AS n,
           count(DISTINCT content) AS variants
    FROM keyed
    GROUP BY table_name, id, line
    UNION ALL
    SELECT unnest(['raw_orders', 'raw_items', 'raw_products', 'raw_customers', 'raw_reviews']),
           false, 0, 0
)
SELECT table_name, sum(n)::BIGINT AS row_count, sum(if(is_key, 0, n))::BIGINT AS null_key_rows,
       count(*) FILTER (is_key) AS distinct_keys,
       count(*) FILTER (is_key AND n > 1) AS repeated_keys,
       count(*) FILTER (is_key AND variants > 1) AS conflicting_keys,
       max(if(is_key, n, 0)) AS max_rows_per_key
FROM per_key
GROUP BY table_name
