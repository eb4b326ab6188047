SELECT
    file_name,
    fields[list_position(names, 'returned')] AS returned,
    fields[list_position(names, 'order_id')] AS order_id
FROM csv_line_outcomes
WHERE feed = 'returns' AND outcome = 'loaded'
