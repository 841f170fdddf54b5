SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
