WITH repaired AS (
    SELECT *,
        CASE
            WHEN ingested_at >= '2022-08-01' AND ingested_at < '2022-09-01'
                AND regexp_full_match(raw.sales, ' *[+-]?[0-9]*,[0-9]{1,2} *')
            THEN replace(raw.sales, ',', '.')::DECIMAL(38, 12)
            ELSE exact_sales
        END AS repaired_sales
    FROM typed_lines
)
SELECT
    order_year, order_month, count(*) AS lines_before, count(*) AS lines_after,
    coalesce(round(sum(exact_sales), 2), 0)::DOUBLE AS sales_before,
    coalesce(round(sum(repaired_sales), 2), 0)::DOUBLE AS sales_after
FROM repaired
GROUP BY ALL
