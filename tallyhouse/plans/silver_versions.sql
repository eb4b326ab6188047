-- The lines of each deployed version of silver, flagged by the notices known at its cut-off.
SELECT
    v.version::BIGINT AS version,
    region, order_id, row_id, order_date, ship_date, ship_mode, customer_id, customer_name,
    segment, country, city, state, postal_code, product_id, category, sub_category, product_name,
    sales, quantity, discount, profit, ingested_at AS _ingestion_timestamp,
    coalesce(returned_at < v.cut_off, false) AS is_returned, regional_manager, exact_sales
FROM enriched_lines
JOIN (
    VALUES (0, TIMESTAMP '2023-01-01'), (1, TIMESTAMP '2024-10-01'), (2, TIMESTAMP 'infinity')
) v(version, cut_off) ON ingested_at < v.cut_off
