SELECT
    order_id,
    min(order_date) AS order_date,
    max(ship_date) AS last_ship_date,
    min(customer_id) AS customer_id,
    min(region) AS region,
    count(*) AS n_lines,
    count(DISTINCT product_id) AS n_products,
    sum(quantity)::BIGINT AS units,
    round(sum(exact_sales), 2)::DOUBLE AS total_sales,
    round(sum(exact_profit), 2)::DOUBLE AS total_profit,
    bool_or(is_returned) AS is_returned
FROM enriched_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
