WITH checked AS (
    SELECT order_id IS NOT NULL AS order_id_present,
           product_id IS NOT NULL AS product_id_present,
           isfinite(price_number) AND price_number > 0 AS price_positive,
           isfinite(freight) AND freight >= 0 AS freight_not_negative,
           ship_by IS NOT NULL AS ship_by_readable,
           order_id_present AND product_id_present AND price_positive AND freight_not_negative
               AND ship_by_readable AS all_rules
    FROM item_rows
), failures AS (
    SELECT count(*) AS row_count, count(if(COLUMNS(*), NULL, 1)) FROM checked
)
SELECT rule_name, row_count, failed_rows, failed_rows * 100 <= row_count AS passed
FROM failures UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (row_count))))
