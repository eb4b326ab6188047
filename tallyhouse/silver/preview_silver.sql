SELECT order_id, order_date, category, region, regional_manager, sales, profit, is_returned
FROM enriched_lines
ORDER BY
    order_date DESC NULLS LAST, order_id NULLS LAST, category NULLS LAST, region NULLS LAST,
    sales NULLS LAST, profit NULLS LAST
LIMIT 20
