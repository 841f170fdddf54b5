SELECT total_items,
       coalesce(sign(millionths) * ((abs(millionths) // total_items + 5000) // 10000) / 100,
                revenue) AS mean_price,
       coalesce(sign(millionths) * ((abs(millionths) + 5000) // 10000) / 100,
                revenue) AS total_revenue,
       null_prices
FROM (
    SELECT count(*) AS total_items, sum(price) AS revenue, count(*) - count(price) AS null_prices,
           if(isfinite(sum(price)), sum(TRY_CAST(price * 1e6 AS HUGEINT)), NULL) AS millionths
    FROM clean_lines
)
