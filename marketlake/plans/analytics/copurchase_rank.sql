WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS partner,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_members a
    JOIN basket_members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), linked AS (
    SELECT product_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY product_id
), steps (step, product_id, n, centrality) AS (
    SELECT 0, product_id, n, 1 / n FROM linked
    UNION ALL
    SELECT step + 1, partner, n, 0.15::DOUBLE / n + 0.85 * sum(centrality * share)
    FROM steps JOIN links USING (product_id)
    WHERE step < 10
    GROUP BY step, partner, n
)
SELECT product_id, neighbours, centrality FROM steps JOIN linked USING (product_id) WHERE step = 10
