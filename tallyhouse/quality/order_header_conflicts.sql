SELECT
    order_id, field_name,
    count(DISTINCT value) AS distinct_values,
    min(value) AS lowest_value,
    max(value) AS highest_value
FROM (
    SELECT order_id, order_date::VARCHAR AS order_date, ship_mode, customer_id, segment, postal_code, region
    FROM typed_lines
    WHERE order_id IS NOT NULL
) UNPIVOT (value FOR field_name IN (COLUMNS(* EXCLUDE (order_id))))
GROUP BY order_id, field_name
HAVING distinct_values > 1
