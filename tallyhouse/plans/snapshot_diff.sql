WITH now AS (SELECT * FROM silver_orders_enriched),
target AS (SELECT * FROM rollback_silver),
tagged AS (
    SELECT row_id, 'current' AS tag FROM now
    UNION ALL SELECT row_id, 'target' FROM target
    UNION ALL SELECT row_id, 'removed' FROM (SELECT * FROM now EXCEPT ALL SELECT * FROM target)
    UNION ALL SELECT row_id, 'added' FROM (SELECT * FROM target EXCEPT ALL SELECT * FROM now)
)
SELECT
    row_id,
    CASE WHEN bool_or(tag = 'target') THEN 'altered' ELSE 'removed' END AS change,
    count(*) FILTER (tag = 'current') AS current_rows,
    count(*) FILTER (tag = 'target') AS target_rows,
    count(*) FILTER (tag = 'removed') AS rows_removed,
    count(*) FILTER (tag = 'added') AS rows_added
FROM tagged
GROUP BY row_id
HAVING rows_removed + rows_added > 0
