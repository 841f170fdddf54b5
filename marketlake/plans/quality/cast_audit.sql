SELECT table_name, column_name, count(is_readable) AS row_count,
       count(is_readable) - count(raw_value) AS missing,
       count(raw_value) FILTER (NOT is_readable) AS malformed,
       count(*) FILTER (is_readable) AS valid
FROM (
    VALUES ('raw_items', 'price'), ('raw_items', 'freight_value'),
           ('raw_items', 'shipping_limit_date'), ('raw_payments', 'payment_value'),
           ('raw_products', 'product_weight_g'), ('raw_orders', 'order_purchase_timestamp')
) audited (table_name, column_name)
LEFT JOIN audited_cells USING (table_name, column_name)
GROUP BY 1, 2
