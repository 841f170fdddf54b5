WITH revenues AS (
    SELECT product_id, sum(price_cents)::BIGINT AS revenue_cents
    FROM clean_lines
    GROUP BY product_id
    HAVING revenue_cents > 0
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue_cents) OVER best AS so_far,
           sum(revenue_cents) OVER () AS everything
    FROM revenues
    WINDOW best AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, revenue_rank, so_far / everything AS cumulative_share,
       CASE WHEN (so_far - revenue_cents) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - revenue_cents) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
