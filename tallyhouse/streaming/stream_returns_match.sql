SELECT
    n.order_id,
    notice_at,
    count(row_id) AS matched_lines,
    coalesce(round(sum(exact_sales), 2), 0)::DOUBLE AS matched_sales
FROM (
    SELECT DISTINCT order_id, ingested_at AS notice_at
    FROM raw_returns
    WHERE lower(returned) = 'yes' AND order_id IS NOT NULL
) n
LEFT JOIN typed_lines l ON l.order_id = n.order_id
    AND l.ingested_at BETWEEN notice_at - INTERVAL 60 DAY AND notice_at + INTERVAL 7 DAY
GROUP BY n.order_id, notice_at
