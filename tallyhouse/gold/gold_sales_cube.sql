SELECT
    grouping(region, segment, category, order_year)::INTEGER AS rolled_up,
    region, segment, category, order_year,
    count(*) AS n_lines,
    round(sum(exact_sales), 2)::DOUBLE AS total_sales,
    round(sum(exact_profit), 2)::DOUBLE AS total_profit,
    count(DISTINCT order_id) AS total_orders
FROM typed_lines
GROUP BY CUBE (region, segment, category, order_year)
HAVING count(*) > 0
