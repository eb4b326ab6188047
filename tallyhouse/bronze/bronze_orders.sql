SELECT
    file_name,
    fields[list_position(names, 'row_id')] AS row_id,
    fields[list_position(names, 'order_id')] AS order_id,
    fields[list_position(names, 'order_date')] AS order_date,
    fields[list_position(names, 'ship_date')] AS ship_date,
    fields[list_position(names, 'ship_mode')] AS ship_mode,
    fields[list_position(names, 'customer_id')] AS customer_id,
    fields[list_position(names, 'customer_name')] AS customer_name,
    fields[list_position(names, 'segment')] AS segment,
    fields[list_position(names, 'country')] AS country,
    fields[list_position(names, 'city')] AS city,
    fields[list_position(names, 'state')] AS state,
    fields[list_position(names, 'postal_code')] AS postal_code,
    fields[list_position(names, 'region')] AS region,
    fields[list_position(names, 'product_id')] AS product_id,
    fields[list_position(names, 'category')] AS category,
    fields[list_position(names, 'sub_category')] AS sub_category,
    fields[list_position(names, 'product_name')] AS product_name,
    fields[list_position(names, 'sales')] AS sales,
    fields[list_position(names, 'quantity')] AS quantity,
    fields[list_position(names, 'discount')] AS discount,
    fields[list_position(names, 'profit')] AS profit
FROM csv_line_outcomes
WHERE feed = 'orders' AND outcome = 'loaded'
