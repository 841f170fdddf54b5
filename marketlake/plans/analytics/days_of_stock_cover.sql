SELECT product_id, stock_day, units_on_hand, coalesce(sold, 0) AS recent_sales,
       greatest(units_on_hand, 0) * 90 / sold AS days_of_cover, lead_time_days,
       days_of_cover < lead_time_days AS below_lead_time
FROM (
    SELECT * FROM stock_readings
    WHERE stock_day < '2026-01-01'
    QUALIFY stock_day = max(stock_day) OVER (PARTITION BY product_id)
) LEFT JOIN (
    SELECT product_id, count(*) AS sold
    FROM timed_sales
    WHERE DATE '2026-01-01' - purchase_at::DATE BETWEEN 1 AND 90
    GROUP BY product_id
) USING (product_id) LEFT JOIN lead_times USING (product_id)
