SELECT * EXCLUDE (stays) REPLACE (
    CASE WHEN stays THEN customer_id END AS customer_id,
    CASE WHEN stays THEN customer_name END AS customer_name,
    CASE WHEN stays THEN city END AS city,
    CASE WHEN stays THEN postal_code END AS postal_code
)
FROM (
    SELECT *, customer_id IS NULL
        OR max(_ingestion_timestamp) OVER (PARTITION BY customer_id) >= '2023-04-01' AS stays
    FROM silver_orders_enriched
)
