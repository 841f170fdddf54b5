SELECT product_id, stock_day, previous_day, units_on_hand, units_sold,
       previous_units + coalesce(units_received, 0) - units_sold AS expected_units,
       units_on_hand - expected_units AS unexplained_units
FROM (
    SELECT *, (SELECT count(*) FROM raw_items i JOIN each_order USING (order_id)
               WHERE i.product_id = r.product_id AND purchase_at::DATE > previous_day
                 AND purchase_at::DATE <= stock_day) AS units_sold
    FROM (
        SELECT *, lag(stock_day) OVER days AS previous_day,
               lag(units_on_hand) OVER days AS previous_units
        FROM stock_readings
        WINDOW days AS (PARTITION BY product_id ORDER BY stock_day)
    ) r
)
WHERE unexplained_units <> 0
