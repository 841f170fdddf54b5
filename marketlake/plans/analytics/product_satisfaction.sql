SELECT product_id, count(*) AS ratings, avg(score) AS mean_score,
       avg(if(score <= 2, 1, 0)) AS low_share
FROM each_rating JOIN basket_members USING (order_id)
GROUP BY product_id
