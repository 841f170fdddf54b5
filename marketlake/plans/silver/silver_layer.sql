SELECT 'silver_payments' AS view_name, count(*) AS row_count FROM raw_payments
UNION ALL SELECT 'silver_orders', count(*) FROM raw_orders
UNION ALL SELECT 'validated_sales', count(*) FROM valid_sales
UNION ALL SELECT 'silver_customers', count(customer_id) FROM raw_customers
UNION ALL SELECT 'silver_reviews', count(review_id) FROM raw_reviews
UNION ALL SELECT 'silver_geolocation', count(*) FROM raw_geolocation
UNION ALL SELECT 'silver_products', count(*) FROM raw_products
UNION ALL SELECT 'typed_items', count(*) FROM raw_items
UNION ALL SELECT 'silver_order_items', count(*) FROM clean_lines
UNION ALL SELECT 'silver_sales', count(*) FROM clean_lines
UNION ALL SELECT 'customer_profile', count(*) FROM raw_customers
UNION ALL SELECT 'typed_reviews', count(*) FROM readable_reviews
UNION ALL SELECT 'typed_geolocation', count(*) FROM readable_locations
