SELECT customer_state, month_start, count(*) AS ratings, avg(score) AS mean_score,
       sum(sum(score)) OVER recent / sum(count(*)) OVER recent AS mean_score_3m
FROM each_rating JOIN each_order USING (order_id) JOIN each_account USING (customer_id)
WHERE customer_state IS NOT NULL AND month_start IS NOT NULL
GROUP BY customer_state, month_start
WINDOW recent AS (
    PARTITION BY customer_state ORDER BY month_start RANGE INTERVAL 2 MONTHS PRECEDING)
