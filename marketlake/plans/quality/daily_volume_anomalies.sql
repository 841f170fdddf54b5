WITH days AS (
    SELECT unnest(generate_series(
        min(purchase_at)::DATE, max(purchase_at)::DATE, INTERVAL 1 DAY))::DATE AS purchase_day
    FROM order_rows
), daily AS (
    SELECT purchase_day, count(purchase_at) AS n
    FROM days LEFT JOIN order_rows ON purchase_at::DATE = purchase_day
    GROUP BY purchase_day
)
SELECT purchase_day, n AS order_rows,
       if(count(*) OVER past = 28, median(n) OVER past, NULL) AS baseline,
       CASE WHEN baseline IS NULL THEN 'NO_BASELINE' WHEN n < baseline / 2 THEN 'LOW'
            WHEN n > baseline * 2 THEN 'HIGH' ELSE 'OK' END AS verdict
FROM daily
WINDOW past AS (ORDER BY purchase_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
