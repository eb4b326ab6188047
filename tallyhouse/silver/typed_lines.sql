-- Every order line typed, with its amounts also as exact decimals, its order month and its text.
SELECT
    * EXCLUDE (kind, change_id, changed_at, is_delete),
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month
FROM typed_rows
WHERE kind = 'line'
