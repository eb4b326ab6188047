SELECT
    region, order_id, row_id, order_date, ship_date, ship_mode, customer_id, customer_name,
    segment, country, city, state, postal_code, product_id, category, sub_category, product_name,
    sales, quantity, discount, profit, ingested_at AS _ingestion_timestamp,
    is_returned, regional_manager
FROM enriched_lines
