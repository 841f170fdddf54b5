WITH activity AS (
    SELECT customer_unique_id, month_start,
           min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM each_order JOIN each_account USING (customer_id)
    WHERE purchase_at IS NOT NULL AND customer_unique_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM activity
    GROUP BY cohort_month
)
SELECT cohort_month, datediff('month', cohort_month, month_start)::INTEGER AS months_later,
       count(DISTINCT customer_unique_id) AS active_persons, cohort_size,
       active_persons / cohort_size AS retention
FROM activity JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
