SELECT
    file_name,
    count(*) AS loaded_rows,
    count(DISTINCT order_id) AS distinct_orders,
    sum(len(fields) - list_count(fields))::BIGINT AS null_fields
FROM (SELECT file_name, order_id, list_value(*COLUMNS(* EXCLUDE (file_name))) AS fields FROM bronze_orders)
GROUP BY file_name
