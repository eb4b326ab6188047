WITH visits AS (
    SELECT DISTINCT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM typed_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM visits
),
aged AS (SELECT *, unnest(range(90))::INTEGER AS age FROM visits)
SELECT
    as_of_date,
    count(DISTINCT customer_id) FILTER (first_date = as_of_date) AS new_customers,
    count(DISTINCT customer_id) FILTER (age = 0) AS active_1d,
    count(DISTINCT customer_id) FILTER (age < 30) AS active_30d,
    count(DISTINCT customer_id) AS active_90d
FROM calendar LEFT JOIN aged ON order_date + age = as_of_date
GROUP BY as_of_date
