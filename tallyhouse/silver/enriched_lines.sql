-- Typed lines with their manager, their returned flag and the time of the first yes notice.
SELECT l.*, r.returned_at, r.returned_at IS NOT NULL AS is_returned, p.regional_manager
FROM typed_lines l
LEFT JOIN (
    SELECT order_id, min(ingested_at) AS returned_at
    FROM raw_returns
    WHERE lower(returned) = 'yes'
    GROUP BY order_id
) r ON r.order_id = l.order_id
LEFT JOIN silver_people_cleaned p ON p.region = l.region
