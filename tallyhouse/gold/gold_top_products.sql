WITH products AS (
    SELECT
        region, order_year, product_id,
        coalesce(round(sum(exact_sales), 2), 0)::DOUBLE AS total_sales,
        coalesce(round(sum(exact_profit), 2), 0)::DOUBLE AS total_profit
    FROM typed_lines
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT *, 'best' AS side,
        row_number() OVER (PARTITION BY region, order_year ORDER BY total_profit DESC, product_id) AS position
    FROM products
    UNION ALL
    SELECT *, 'worst',
        row_number() OVER (PARTITION BY region, order_year ORDER BY total_profit, product_id)
    FROM products
)
SELECT region, order_year, side, position::INTEGER AS position, product_id, total_sales, total_profit
FROM sides
WHERE position <= 5
