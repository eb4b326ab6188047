WITH delays AS (
    SELECT region, ship_mode, CASE WHEN ship_date >= order_date THEN ship_date - order_date END AS days
    FROM typed_lines
)
SELECT
    region, ship_mode,
    count(*) AS n_lines,
    count(days) AS timed_lines,
    avg(days) AS mean_days,
    list(days ORDER BY days NULLS LAST)[(count(days) * 50 + 99) // 100]::INTEGER AS median_days,
    list(days ORDER BY days NULLS LAST)[(count(days) * 95 + 99) // 100]::INTEGER AS p95_days,
    max(days)::INTEGER AS max_days
FROM delays
GROUP BY region, ship_mode
