WITH RECURSIVE edges AS MATERIALIZED (
    SELECT a.product_id AS one, b.product_id AS other,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_contents a JOIN basket_contents b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
nodes AS (SELECT one AS product_id, count(*) AS neighbours, count(*) OVER () AS n FROM edges GROUP BY one),
scores(iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, other, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN edges ON one = product_id
    WHERE iteration < 20
    GROUP BY iteration, other, n
)
SELECT product_id, neighbours, score
FROM nodes JOIN scores USING (product_id)
WHERE iteration = 20
