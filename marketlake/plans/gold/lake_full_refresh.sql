SELECT reorder_status, count(*) AS gold_rows, sum(total_sales)::BIGINT AS total_sales
FROM current_statuses
GROUP BY reorder_status
