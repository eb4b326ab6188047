SELECT
    CASE version WHEN 0 THEN 'by_version' ELSE 'by_time' END AS request,
    version, row_id, order_id, order_date, region, regional_manager, sales, profit, is_returned
FROM silver_versions
WHERE version IN (0, 1)
