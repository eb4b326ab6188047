SELECT * EXCLUDE (version, exact_sales) FROM silver_versions WHERE version = 1
