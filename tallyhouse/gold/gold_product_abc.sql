WITH products AS (
    SELECT product_id, round(sum(exact_sales), 2) AS amount
    FROM typed_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING amount > 0
),
ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_rank, sum(amount) OVER by_sales AS so_far,
        sum(amount) OVER () AS whole
    FROM products
    WINDOW by_sales AS (ORDER BY amount DESC, product_id)
)
SELECT
    product_id, amount::DOUBLE AS total_sales, sales_rank,
    so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - amount) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
