WITH numbered AS (
    SELECT 'category' AS mart, *, row_number() OVER (
        ORDER BY total_profit DESC NULLS LAST, category NULLS LAST, sub_category NULLS LAST
    ) AS position
    FROM gold_sales_by_category
    UNION ALL BY NAME
    SELECT 'regional' AS mart, *, row_number() OVER (
        ORDER BY order_year DESC NULLS LAST, order_month DESC NULLS LAST,
            total_profit DESC NULLS LAST, region NULLS LAST
    ) AS position
    FROM gold_regional_performance
)
SELECT
    mart, position::INTEGER AS position, category, sub_category, region, regional_manager,
    order_year, order_month, total_sales, total_profit, average_discount, total_orders,
    returned_orders
FROM numbered
WHERE position <= 10
