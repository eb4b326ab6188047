SELECT * FROM silver_merge_changes
