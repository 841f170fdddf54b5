SELECT 'expect_foreign_key_to_exist_across_domains' AS rule_name,
       if(count(*) = 0, 'SUCCESS', 'FAILED') AS result, count(*) AS orphan_count,
       coalesce(list_sort(list(review_id || '|' || order_id))[:5], []) AS examples
FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
