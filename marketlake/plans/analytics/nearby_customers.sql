SELECT d.zip_code, coalesce(sum(n) FILTER (other_zip = d.zip_code), 0)::BIGINT AS own_customers,
       count(*) - 1 AS nearby_zips, coalesce(sum(n), 0)::BIGINT AS nearby_customers
FROM zip_distances d
LEFT JOIN (SELECT zip_code, count(*) AS n FROM each_account GROUP BY ALL) a
  ON a.zip_code = other_zip
WHERE km <= 25
GROUP BY d.zip_code
