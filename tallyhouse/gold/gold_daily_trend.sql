WITH sold AS (
    SELECT region, order_date AS sales_date, sum(exact_sales) AS sales
    FROM typed_lines
    WHERE region IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        region, min(sales_date) AS first_day,
        unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM sold
    GROUP BY region
),
series AS (
    SELECT
        region, sales_date, first_day,
        coalesce(round(sales, 2), 0) AS day,
        coalesce(round(sum(sales) OVER (days ROWS 6 PRECEDING), 2), 0) AS week,
        coalesce(round(sum(sales) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 2), 0) AS earlier
    FROM calendar LEFT JOIN sold USING (region, sales_date)
    WINDOW days AS (PARTITION BY region ORDER BY sales_date)
)
SELECT
    region, sales_date, day::DOUBLE AS day_sales, week::DOUBLE AS sales_7d,
    earlier::DOUBLE AS prior_28d,
    sales_date - first_day >= 28 AND earlier > 0 AND 28 * day > 3 * earlier AS is_spike
FROM series
