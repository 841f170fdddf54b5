SELECT count(*) AS sales_rows, sum(price) AS price_sum, count(*) - count(price) AS null_prices
FROM valid_sales
