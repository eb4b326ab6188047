-- The current version holds the second delivery. All versions have the same managers, so these
-- are left out of the comparisons.
WITH versions(version, shows) AS (VALUES (0, 1), (1, 2), (2, 3), (3, 2)),
line_surplus AS (
    SELECT version, l.* EXCLUDE (run_no, regional_manager),
        sum((run_no = shows)::INTEGER - (run_no = 2)::INTEGER) AS surplus
    FROM versions JOIN delivered_lines l ON run_no IN (shows, 2) GROUP BY ALL
),
mart_surplus AS (
    SELECT version, m.* EXCLUDE (run_no, new_files, regional_manager),
        sum((run_no = shows)::INTEGER - (run_no = 2)::INTEGER) AS surplus
    FROM versions JOIN medallion_incremental_run m ON run_no IN (shows, 2) GROUP BY ALL
),
changed_keys AS (
    SELECT DISTINCT version, mart, category, sub_category, region, order_year, order_month
    FROM mart_surplus WHERE surplus <> 0
)
SELECT
    v.version::BIGINT AS version, v.version = 3 AS is_current, count(run_no) AS n_rows,
    count(run_no) FILTER (is_returned) AS returned_lines,
    count(run_no) FILTER (order_date IS NULL) AS undated_lines,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    (SELECT coalesce(sum(greatest(-surplus, 0)), 0)::BIGINT FROM line_surplus s WHERE s.version = v.version)
        AS rows_removed,
    (SELECT coalesce(sum(greatest(surplus, 0)), 0)::BIGINT FROM line_surplus s WHERE s.version = v.version)
        AS rows_added,
    (SELECT count(*) FROM changed_keys k WHERE k.version = v.version AND mart = 'category')
        AS category_rows_changed,
    (SELECT count(*) FROM changed_keys k WHERE k.version = v.version AND mart = 'regional')
        AS regional_rows_changed
FROM versions v LEFT JOIN delivered_lines ON run_no = shows
GROUP BY v.version
