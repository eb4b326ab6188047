SELECT DISTINCT * EXCLUDE (ingested_at) FROM raw_orders
