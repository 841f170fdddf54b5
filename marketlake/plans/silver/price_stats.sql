SELECT sum(price_number) AS price_sum, avg(price_number) AS price_mean,
       max(price_number) AS price_max
FROM item_rows
