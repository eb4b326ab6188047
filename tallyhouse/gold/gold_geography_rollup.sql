WITH nodes AS (
    SELECT
        (3 - grouping(country) - grouping(state) - grouping(city))::INTEGER AS depth,
        country, state, city,
        round(sum(exact_sales), 2)::DOUBLE AS total_sales,
        round(sum(exact_profit), 2)::DOUBLE AS total_profit,
        count(DISTINCT customer_id) AS customers
    FROM typed_lines
    GROUP BY ROLLUP (country, state, city)
    HAVING count(*) > 0
)
SELECT n.*, n.total_sales / nullif(p.total_sales, 0) AS share_of_parent
FROM nodes n
LEFT JOIN nodes p ON p.depth = n.depth - 1
    AND (p.depth < 1 OR p.country IS NOT DISTINCT FROM n.country)
    AND (p.depth < 2 OR p.state IS NOT DISTINCT FROM n.state)
