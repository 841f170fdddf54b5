WITH readings AS (SELECT * FROM stock_readings WHERE stock_day < '2026-01-01')
SELECT product_id, min(stock_day) AS out_from, back_on,
       (coalesce(back_on, DATE '2026-01-01') - min(stock_day))::INT AS days_out,
       -min(units_on_hand) AS peak_backorder
FROM (
    SELECT *, (SELECT min(later.stock_day) FROM readings later
               WHERE later.product_id = r.product_id AND later.stock_day > r.stock_day
                 AND later.units_on_hand > 0) AS back_on
    FROM readings r
    WHERE units_on_hand <= 0
)
GROUP BY product_id, back_on
