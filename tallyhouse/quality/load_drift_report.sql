WITH cells AS (
    SELECT
        unnest(['ship_mode', 'segment', 'region', 'category', 'sub_category', 'discount'])
            AS column_name,
        date_trunc('month', ingested_at)::DATE AS load_month,
        unnest([ship_mode, segment, region, category, sub_category, discount]) AS value
    FROM raw_orders
),
sizes AS (SELECT column_name, load_month, count(*) AS n_lines FROM cells GROUP BY ALL),
month_pairs AS (
    SELECT s.*, p.load_month AS prior_month, p.n_lines AS prior_lines
    FROM sizes s
    JOIN sizes p ON p.column_name = s.column_name AND p.load_month + INTERVAL 1 MONTH = s.load_month
),
moves AS (
    SELECT
        m.column_name, m.load_month, n_lines, prior_lines, value,
        abs(count(*) FILTER (c.load_month = m.load_month) / n_lines
            - count(*) FILTER (c.load_month = m.prior_month) / prior_lines) AS move
    FROM month_pairs m
    JOIN cells c ON c.column_name = m.column_name AND c.load_month IN (m.load_month, m.prior_month)
    GROUP BY m.column_name, m.load_month, n_lines, prior_lines, value
)
SELECT
    column_name, load_month, n_lines, prior_lines, sum(move) / 2 AS drift,
    first(value ORDER BY move DESC, value) FILTER (value IS NOT NULL) AS biggest_mover
FROM moves
GROUP BY ALL
