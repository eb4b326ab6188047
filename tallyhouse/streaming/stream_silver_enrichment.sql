SELECT * FROM silver_orders_enriched
