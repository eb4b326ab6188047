SELECT row_id, order_id, order_date, NULL::VARCHAR AS postal_code, sales, is_returned
FROM enriched_lines
