WITH marts AS (
    SELECT
        version, region,
        year(order_date)::INTEGER AS order_year,
        month(order_date)::INTEGER AS order_month,
        round(sum(exact_sales), 2)::DOUBLE AS total_sales,
        count(DISTINCT order_id) AS total_orders,
        count(*) FILTER (is_returned) AS returned_orders
    FROM silver_versions
    GROUP BY ALL
)
SELECT
    b.region, b.order_year, b.order_month,
    CASE WHEN a.version IS NULL THEN 'removed' ELSE 'altered' END AS change,
    b.total_sales AS sales_before, a.total_sales AS sales_after,
    b.total_orders AS orders_before, a.total_orders AS orders_after,
    b.returned_orders AS returned_before, a.returned_orders AS returned_after
FROM marts b
LEFT JOIN marts a ON a.version = 1
    AND a.region IS NOT DISTINCT FROM b.region
    AND a.order_year IS NOT DISTINCT FROM b.order_year
    AND a.order_month IS NOT DISTINCT FROM b.order_month
WHERE b.version = 2 AND (
    a.total_sales IS DISTINCT FROM b.total_sales
    OR a.total_orders IS DISTINCT FROM b.total_orders
    OR a.returned_orders IS DISTINCT FROM b.returned_orders
)
