SELECT
    coalesce(c.standard_value, l.category) AS category,
    coalesce(s.standard_value, l.sub_category) AS sub_category,
    round(sum(exact_sales), 2)::DOUBLE AS total_sales,
    round(sum(exact_profit), 2)::DOUBLE AS total_profit,
    -- The exact mean in thousandths, halves away from zero, by integer division.
    sign(sum(exact_discount))
        * (floor(abs(sum(exact_discount)) * 2000 + count(discount))::HUGEINT // (2 * count(discount)))
        / 1000 AS average_discount,
    count(DISTINCT order_id) AS total_orders
FROM typed_lines l
LEFT JOIN dimension_spelling_map c ON c.column_name = 'category' AND c.raw_value = l.category
LEFT JOIN dimension_spelling_map s ON s.column_name = 'sub_category' AND s.raw_value = l.sub_category
GROUP BY 1, 2
