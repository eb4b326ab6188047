SELECT l.*, coalesce(r.is_returned, false) AS is_returned
FROM silver_orders_cleaned l
LEFT JOIN silver_returns_cleaned r ON r.order_id = l.order_id
