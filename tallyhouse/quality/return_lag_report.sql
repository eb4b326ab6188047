WITH dated AS (
    SELECT
        year(min(order_date))::INTEGER AS order_year,
        month(min(order_date))::INTEGER AS order_month,
        (min(returned_at)::DATE - min(order_date))::INTEGER AS lag
    FROM enriched_lines
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY order_id
),
months AS (
    SELECT
        order_year, order_month, count(*) AS total_orders, count(lag) AS returned,
        list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM dated
    GROUP BY ALL
)
SELECT
    order_year, order_month, total_orders, returned AS returned_orders_distinct,
    lags[(returned * 50 + 99) // 100] AS median_lag_days,
    lags[(returned * 95 + 99) // 100] AS p95_lag_days,
    lags[-1] AS max_lag_days
FROM months
