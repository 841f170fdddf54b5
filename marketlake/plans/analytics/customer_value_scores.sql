SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY paid_cents) - 1) // count(*) OVER ())::INT AS money_score
FROM (
    SELECT customer_unique_id, max(purchase_at)::DATE AS last_order_day,
           count(DISTINCT order_id) AS order_count, coalesce(sum(cents), 0)::BIGINT AS paid_cents
    FROM each_order JOIN each_account USING (customer_id) LEFT JOIN payment_rows USING (order_id)
    WHERE purchase_at IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
