WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM zip_distances WHERE km <= 10
), reached (start, zip_code) AS (
    SELECT zip_code, zip_code FROM links GROUP BY zip_code HAVING zip_code = min(other_zip)
    UNION
    SELECT start, other_zip FROM reached JOIN links USING (zip_code)
)
SELECT zip_code, min(start) AS zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_zips
FROM reached
GROUP BY zip_code
