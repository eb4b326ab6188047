SELECT * REPLACE (
    EXISTS (
        SELECT 1
        FROM raw_returns r
        WHERE r.order_id = s.order_id AND lower(r.returned) = 'yes' AND r.ingested_at < '2025-01-01'
    ) AS is_returned
)
FROM silver_orders_enriched s
WHERE _ingestion_timestamp < '2025-01-01'
