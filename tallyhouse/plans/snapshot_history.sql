SELECT
    h.version::BIGINT AS version, operation, restored_from::BIGINT AS restored_from,
    count(row_id) AS n_rows,
    count(row_id) FILTER (is_returned) AS returned_lines,
    count(row_id) FILTER (order_date IS NULL) AS undated_lines,
    round(sum(exact_sales), 2)::DOUBLE AS total_sales
FROM (
    VALUES (0, 'WRITE', NULL), (1, 'WRITE', NULL), (2, 'WRITE', NULL), (3, 'RESTORE', 1)
) h(version, operation, restored_from)
LEFT JOIN silver_versions v ON v.version = coalesce(h.restored_from, h.version)
GROUP BY ALL
