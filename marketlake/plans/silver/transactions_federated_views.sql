SELECT 'silver_payments' AS view_name, count(*) AS row_count FROM raw_payments
UNION ALL
SELECT 'silver_orders', count(*) FROM raw_orders
UNION ALL
SELECT 'validated_sales', count(*) FROM valid_sales
