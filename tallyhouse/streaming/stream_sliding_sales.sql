SELECT
    region,
    order_date - days_in AS window_start,
    count(*) AS n_lines,
    coalesce(round(sum(exact_sales), 2), 0)::DOUBLE AS total_sales,
    coalesce(round(sum(exact_profit), 2), 0)::DOUBLE AS total_profit
FROM (SELECT *, unnest(range(7))::INTEGER AS days_in FROM typed_lines)
WHERE ingested_at::DATE - order_date <= 30
GROUP BY region, window_start
