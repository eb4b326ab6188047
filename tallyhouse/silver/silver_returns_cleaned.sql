SELECT DISTINCT order_id, true AS is_returned
FROM raw_returns
WHERE lower(returned) = 'yes' AND order_id IS NOT NULL
