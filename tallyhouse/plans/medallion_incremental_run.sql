SELECT
    run_no, (SELECT count(*) FROM delivered_files WHERE delivery = run_no) AS new_files,
    CASE WHEN grouping(category) = 0 THEN 'category' ELSE 'regional' END AS mart,
    category, sub_category, region, regional_manager, order_year, order_month,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    CASE WHEN mart = 'category' THEN sign(sum(discount))
        * (floor(abs(sum(discount)) * 2000 + count(discount))::HUGEINT // (2 * count(discount)))
        / 1000 END AS average_discount,
    count(DISTINCT order_id) AS total_orders,
    CASE WHEN mart = 'regional' THEN count(*) FILTER (is_returned) END AS returned_orders,
    CASE WHEN mart = 'regional' THEN count(DISTINCT order_id) FILTER (is_returned) END
        AS returned_orders_distinct
FROM (
    SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month
    FROM delivered_lines
)
GROUP BY run_no,
    GROUPING SETS ((category, sub_category), (region, regional_manager, order_year, order_month))
