WITH cells AS (
    SELECT 'raw_orders' AS table_name, column_name, value
    FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, ingested_at))))
    UNION ALL
    SELECT 'raw_returns', column_name, value
    FROM raw_returns UNPIVOT INCLUDE NULLS (value FOR column_name IN (returned, order_id))
    UNION ALL
    SELECT 'raw_people', column_name, value
    FROM raw_people UNPIVOT INCLUDE NULLS (value FOR column_name IN (person, region))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS n FROM cells)
SELECT
    table_name, column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS null_values,
    count(*) FILTER (trim(value, ' ') = '') AS blank_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM counted
GROUP BY ALL
