SELECT count(*) AS joined_rows, count(*) - count(purchase_at) AS null_purchase_times,
       count(*) - count(price_number) AS null_prices, count(*) - count(amount) AS null_amounts
FROM order_rows LEFT JOIN item_rows USING (order_id) LEFT JOIN payment_rows USING (order_id)
