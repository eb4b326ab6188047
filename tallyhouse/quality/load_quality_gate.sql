WITH loads AS (
    SELECT
        date_trunc('month', ingested_at)::DATE AS load_month,
        count(*) AS n_lines,
        count(*) FILTER (
            order_id IS NULL OR order_date IS NULL OR sales IS NULL OR quantity IS NULL
            OR discount IS NULL OR profit IS NULL
        ) AS damaged_lines,
        CASE WHEN damaged_lines * 20 > n_lines THEN 'held' ELSE 'published' END AS verdict
    FROM typed_lines
    GROUP BY load_month
)
SELECT *, (sum(CASE WHEN verdict = 'held' THEN 0 ELSE n_lines END) OVER (ORDER BY load_month))::BIGINT
    AS published_lines
FROM loads
