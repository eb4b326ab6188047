WITH placed AS (
    SELECT customer_id, order_id, min(order_date) AS order_date,
        coalesce(round(sum(exact_sales), 2), 0) AS amount
    FROM typed_lines
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_id
)
SELECT
    customer_id, order_id, order_date,
    row_number() OVER in_time AS order_no,
    amount::DOUBLE AS order_sales,
    (order_date - lag(order_date) OVER in_time)::INTEGER AS days_since_previous,
    (sum(amount) OVER in_time)::DOUBLE AS lifetime_sales
FROM placed
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_id)
