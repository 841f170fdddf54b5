SELECT month_start, coalesce(payment_type, 'unknown') AS payment_type, count(*) AS payment_rows,
       count(DISTINCT order_id) AS order_count, sum(cents)::BIGINT AS paid_cents,
       paid_cents / nullif(sum(paid_cents) OVER (PARTITION BY month_start), 0) AS month_share
FROM payment_rows JOIN each_order USING (order_id)
WHERE cents IS NOT NULL AND month_start IS NOT NULL
GROUP BY 1, 2
