WITH days AS (
    SELECT customer_id, order_date, segment
    FROM typed_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND segment IS NOT NULL
    GROUP BY customer_id, order_date, segment
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY count(*) DESC, segment) = 1
),
starts AS (
    SELECT *
    FROM days
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT
    customer_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    segment,
    order_date AS valid_from,
    lead(order_date) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
