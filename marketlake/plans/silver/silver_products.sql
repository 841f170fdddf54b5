SELECT product_id, product_category_name, weight_g FROM product_rows
