SELECT zip_code, p.latitude, p.longitude,
       if(abs(p.latitude) > 90 OR abs(p.longitude) > 180, 'OUT_OF_RANGE', 'FAR') AS reason,
       CASE WHEN reason = 'FAR' THEN 2 * 6371 * asin(sqrt(least(1,
           sin(radians(c.latitude - p.latitude) / 2) ** 2
           + cos(radians(p.latitude)) * cos(radians(c.latitude))
             * sin(radians(c.longitude - p.longitude) / 2) ** 2))) END AS distance_km
FROM location_rows p LEFT JOIN each_zip c USING (zip_code)
WHERE zip_code IS NOT NULL AND isfinite(p.latitude) AND isfinite(p.longitude)
  AND (reason = 'OUT_OF_RANGE' OR distance_km > 50)
