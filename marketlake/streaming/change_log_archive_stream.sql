SELECT DISTINCT seq, op, make_timestamp(epoch_us(changed_at)) AS changed_at, product_id,
       product_category_name, product_weight_g,
       make_timestamp(epoch_us(changed_at))::DATE AS change_day
FROM product_changes
