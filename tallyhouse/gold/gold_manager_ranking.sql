WITH quarters AS (
    SELECT
        order_year, quarter(order_date)::INTEGER AS order_quarter, regional_manager,
        coalesce(round(sum(exact_sales) FILTER (NOT is_returned), 2), 0)::DOUBLE AS net_sales,
        coalesce(round(sum(exact_profit) FILTER (NOT is_returned), 2), 0)::DOUBLE AS net_profit
    FROM enriched_lines
    WHERE regional_manager IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY order_year, order_quarter ORDER BY net_profit DESC))::INTEGER
        AS profit_rank
    FROM quarters
)
SELECT r.*, p.profit_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.regional_manager = r.regional_manager
    AND p.order_year * 4 + p.order_quarter + 1 = r.order_year * 4 + r.order_quarter
