WITH held AS (
    SELECT coalesce(product_category_name, 'unknown') AS category, stock_day,
           greatest(units_on_hand, 0) AS units,
           lead(stock_day, 1, DATE '9999-01-01')
               OVER (PARTITION BY product_id ORDER BY stock_day) AS until_day
    FROM stock_readings LEFT JOIN each_product USING (product_id)
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(stock_day)), max(stock_day),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM held
)
SELECT category, month_start, mean_stock, coalesce(sold, 0) AS total_sales,
       total_sales / nullif(mean_stock, 0) AS turnover
FROM (
    SELECT category, month_start,
           sum(units * greatest(0, least(until_day, last_day(month_start) + 1)
                                   - greatest(stock_day, month_start)))
               / day(last_day(month_start)) AS mean_stock
    FROM held, months
    GROUP BY category, month_start
) LEFT JOIN (
    SELECT coalesce(product_category_name, 'unknown') AS category, month_start, count(*) AS sold
    FROM timed_sales LEFT JOIN each_product USING (product_id)
    GROUP BY ALL
) USING (category, month_start)
