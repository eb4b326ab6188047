SELECT
    category, sub_category, order_year,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (is_returned) AS returned_orders_distinct,
    returned_orders_distinct / nullif(total_orders, 0) AS return_rate,
    coalesce(round(sum(exact_sales), 2), 0)::DOUBLE AS gross_sales,
    coalesce(round(sum(exact_sales) FILTER (is_returned), 2), 0)::DOUBLE AS returned_sales,
    coalesce(round(sum(exact_sales) FILTER (NOT is_returned), 2), 0)::DOUBLE AS net_sales,
    coalesce(round(sum(exact_profit) FILTER (NOT is_returned), 2), 0)::DOUBLE AS net_profit
FROM enriched_lines
GROUP BY category, sub_category, order_year
