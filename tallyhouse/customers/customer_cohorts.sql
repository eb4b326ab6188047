WITH lines AS (
    SELECT customer_id, order_date, exact_sales,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM typed_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(round(sum(exact_sales), 2), 0)::DOUBLE AS total_sales
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
