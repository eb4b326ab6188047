WITH notices AS (
    SELECT
        order_id,
        count(*) FILTER (lower(returned) = 'yes') AS yes_notices,
        count(*) FILTER (lower(returned) = 'no') AS no_notices,
        count(*) - yes_notices - no_notices AS other_notices,
        (SELECT count(*) FROM raw_orders o WHERE o.order_id = r.order_id) AS order_lines
    FROM raw_returns r
    GROUP BY order_id
)
SELECT *, CASE
    WHEN order_id IS NULL THEN 'no_order_id'
    WHEN order_lines = 0 THEN 'unknown_order'
    WHEN yes_notices > 0 AND no_notices > 0 THEN 'conflicting'
    WHEN yes_notices > 0 THEN 'returned'
    ELSE 'not_returned'
END AS status
FROM notices
