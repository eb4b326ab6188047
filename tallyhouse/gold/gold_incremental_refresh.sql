SELECT m.*, EXISTS (
    SELECT 1
    FROM enriched_lines l
    WHERE (l.ingested_at >= '2025-01-01' OR l.returned_at >= '2025-01-01')
        AND l.order_year IS NOT DISTINCT FROM m.order_year
        AND l.order_month IS NOT DISTINCT FROM m.order_month
) AS refreshed
FROM gold_regional_performance m
