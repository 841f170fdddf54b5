WITH inputs (check_name, observed, threshold) AS (
    SELECT 'silver_products', count(*), 0::BIGINT FROM raw_products
    UNION ALL
    SELECT 'silver_sales', count(*), 0 FROM clean_lines
), checks AS (
    SELECT * FROM inputs
    UNION ALL
    SELECT 'gold_output', if((SELECT min(observed) FROM inputs) > 0, count(*), NULL), 28000
    FROM gold_velocities
)
SELECT *, coalesce(observed > threshold, false) AS passed, bool_and(passed) OVER () AS published
FROM checks
