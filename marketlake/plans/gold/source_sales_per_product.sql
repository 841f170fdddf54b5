SELECT product_id, total_sales FROM sales_counts
