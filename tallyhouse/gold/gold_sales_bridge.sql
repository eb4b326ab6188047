WITH products AS (
    SELECT
        category, sub_category, product_id, order_year,
        round(sum(exact_sales), 2) AS sales, sum(quantity) AS units
    FROM typed_lines
    WHERE quantity >= 1 AND product_id IS NOT NULL AND order_date IS NOT NULL
        AND exact_sales IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (order_year + 1 AS order_year) FROM products),
compared AS (
    SELECT
        coalesce(n.category, o.category) AS category,
        coalesce(n.sub_category, o.sub_category) AS sub_category,
        coalesce(n.order_year, o.order_year) AS order_year,
        o.sales AS old_sales, n.sales AS new_sales,
        round((o.sales * 100)::DOUBLE * (n.units - o.units) / o.units)::BIGINT * 0.01 AS volume
    FROM products n
    FULL JOIN earlier o
        ON n.product_id = o.product_id AND n.order_year = o.order_year
        AND n.category IS NOT DISTINCT FROM o.category
        AND n.sub_category IS NOT DISTINCT FROM o.sub_category
)
SELECT
    category, sub_category, order_year,
    sum(old_sales)::DOUBLE AS prior_sales,
    coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
    coalesce(sum(new_sales - old_sales - volume), 0)::DOUBLE AS price_effect,
    coalesce(sum(new_sales) FILTER (old_sales IS NULL), 0)::DOUBLE AS new_products,
    coalesce(-sum(old_sales) FILTER (new_sales IS NULL), 0)::DOUBLE AS dropped_products,
    sum(new_sales)::DOUBLE AS total_sales
FROM compared
GROUP BY ALL
HAVING count(old_sales) > 0 AND count(new_sales) > 0
