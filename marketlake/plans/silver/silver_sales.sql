SELECT order_id, product_id, price FROM clean_lines
