SELECT
    row_id, order_id, order_date, region, regional_manager, sales, profit, is_returned,
    1 + (ingested_at >= '2024-01-01')::INTEGER + (ingested_at >= '2024-10-01')::INTEGER AS loaded_in,
    CASE WHEN is_returned THEN greatest(
        loaded_in,
        1 + (returned_at >= '2024-01-01')::INTEGER + (returned_at >= '2024-10-01')::INTEGER
    ) END AS flagged_in
FROM enriched_lines
