WITH states AS (
    SELECT false AS is_after, order_date, exact_sales FROM typed_lines
    UNION ALL
    SELECT
        true,
        CASE
            WHEN ingested_at >= '2024-10-01' AND ingested_at < '2024-11-01'
                AND regexp_full_match(raw.order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                THEN try_cast(raw.order_date AS DATE)
            ELSE order_date
        END,
        exact_sales
    FROM typed_lines
)
SELECT
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month,
    count(*) FILTER (NOT is_after) AS lines_before,
    count(*) FILTER (is_after) AS lines_after,
    coalesce(round(sum(exact_sales) FILTER (NOT is_after), 2), 0)::DOUBLE AS sales_before,
    coalesce(round(sum(exact_sales) FILTER (is_after), 2), 0)::DOUBLE AS sales_after
FROM states
GROUP BY ALL
