SELECT * EXCLUDE (_ingestion_timestamp, deliveries), NULL::BIGINT AS last_change_id
FROM silver_latest_lines
WHERE row_id NOT IN (SELECT row_id FROM order_changes)
UNION ALL
SELECT
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, city, state, postal_code, region, product_id, category, sub_category, product_name,
    sales, quantity, discount, profit, change_id
FROM typed_rows
WHERE kind = 'change'
QUALIFY NOT is_delete
    AND row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
