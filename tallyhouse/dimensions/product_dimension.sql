SELECT
    product_id,
    first(product_name ORDER BY order_date DESC NULLS LAST, product_name)
        FILTER (product_name IS NOT NULL) AS product_name,
    first(category ORDER BY order_date DESC NULLS LAST, category)
        FILTER (category IS NOT NULL) AS category,
    first(sub_category ORDER BY order_date DESC NULLS LAST, sub_category)
        FILTER (sub_category IS NOT NULL) AS sub_category,
    count(DISTINCT product_name) AS distinct_names,
    min(order_date) AS first_sold,
    max(order_date) AS last_sold
FROM typed_lines
WHERE product_id IS NOT NULL
GROUP BY product_id
