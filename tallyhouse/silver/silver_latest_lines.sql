SELECT
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, city, state, postal_code, region, product_id, category, sub_category, product_name,
    sales, quantity, discount, profit, ingested_at AS _ingestion_timestamp,
    count(*) OVER (PARTITION BY row_id) AS deliveries
FROM typed_lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_id
    ORDER BY ingested_at DESC, [
        -- A null sorts below any text, even an empty one.
        coalesce('.' || x, '') FOR x IN [
            raw.order_id, raw.order_date, raw.ship_date, raw.ship_mode, raw.customer_id,
            raw.customer_name, raw.segment, raw.country, raw.city, raw.state, raw.postal_code,
            raw.region, raw.product_id, raw.category, raw.sub_category, raw.product_name,
            raw.sales, raw.quantity, raw.discount, raw.profit
        ]
    ] DESC
)
