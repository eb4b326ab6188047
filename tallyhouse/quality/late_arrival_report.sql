SELECT
    order_year, order_month,
    count(*) AS n_lines,
    count(*) FILTER (days > 14) AS late_lines,
    coalesce(round(sum(exact_sales) FILTER (days > 14), 2), 0)::DOUBLE AS late_sales,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_lag_days,
    max(days) AS max_lag_days
FROM (SELECT *, (ingested_at::DATE - order_date)::INTEGER AS days FROM typed_lines)
WHERE order_date IS NOT NULL
GROUP BY order_year, order_month
