SELECT 'silver_customers' AS view_name, count(customer_id) AS row_count FROM raw_customers
UNION ALL
SELECT 'silver_reviews', count(review_id) FROM raw_reviews
UNION ALL
SELECT 'silver_geolocation', count(*) FROM raw_geolocation
