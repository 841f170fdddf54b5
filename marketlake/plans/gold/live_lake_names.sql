SELECT unnest(['loaded', 'merged', 'rebuilt']) AS stage, relation_name,
       unnest([at_first, if(relation_name = 'gold', at_first, at_last), at_last]) AS row_count
FROM (
    VALUES ('raw_products', (SELECT count(*) FROM raw_products),
                            (SELECT count(*) FROM current_products)),
           ('raw_items', (SELECT count(*) FROM raw_items), (SELECT count(*) FROM current_items)),
           ('silver_sales', (SELECT count(*) FROM clean_lines),
                            (SELECT count(order_id || product_id) FROM current_items
                             WHERE regexp_full_match(price, '$number'))),
           ('gold', (SELECT count(*) FROM gold_velocities), (SELECT count(*) FROM current_statuses))
) AS counts (relation_name, at_first, at_last)
