SELECT 'silver_products' AS view_name, 'mysql' AS source_label,
       'equipo_inventario' AS owner_label, count(*) AS row_count
FROM raw_products
UNION ALL
SELECT 'silver_orders', 'spanner', 'operaciones', count(*) FROM raw_orders
UNION ALL
SELECT 'silver_customers', 'postgres', 'logistica', count(customer_id) FROM raw_customers
