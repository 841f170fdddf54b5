SELECT *,
       first(city) OVER (PARTITION BY state, city_key ORDER BY occurrences DESC, city)
           AS standard_city
FROM (
    SELECT upper(trim(state, ' ')) AS state, city,
           regexp_replace(trim(lower(strip_accents(city)), ' '), ' +', ' ', 'g') AS city_key,
           count(*) AS occurrences
    FROM (
        SELECT state, city FROM raw_geolocation
        UNION ALL
        SELECT customer_state, customer_city FROM raw_customers
    )
    GROUP BY 1, 2
)
WHERE state IS NOT NULL AND city_key <> ''
