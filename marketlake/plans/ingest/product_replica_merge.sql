SELECT * FROM current_products
