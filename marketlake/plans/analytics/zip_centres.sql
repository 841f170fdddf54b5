SELECT zip_code, points, latitude, longitude, state
FROM each_zip LEFT JOIN (
    SELECT zip_code, state
    FROM location_rows
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND state IS NOT NULL
    GROUP BY zip_code, state
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, state) = 1
) USING (zip_code)
