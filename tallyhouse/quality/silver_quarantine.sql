SELECT
    row_id, order_id, ingested_at,
    concat_ws(
        ',',
        CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'no_order_id' END,
        CASE WHEN order_date IS NULL THEN 'bad_order_date' END,
        CASE WHEN ship_date < order_date THEN 'ships_before_order' END,
        CASE WHEN (sales >= 0) IS NOT TRUE THEN 'bad_sales' END,
        CASE WHEN (quantity >= 1) IS NOT TRUE THEN 'bad_quantity' END,
        CASE WHEN (discount BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_discount' END,
        CASE WHEN profit IS NULL THEN 'bad_profit' END
    ) AS reasons
FROM typed_lines
WHERE reasons <> ''
