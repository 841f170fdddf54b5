WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM raw_customers a JOIN raw_customers b USING (customer_unique_id)
), reached (start, customer_id) AS (
    SELECT customer_id, customer_id FROM each_account
    UNION
    SELECT start, other FROM reached JOIN links USING (customer_id) WHERE start < other
)
SELECT customer_id, min(start) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY customer_id
