WITH grid AS (
    SELECT region, unnest((SELECT list(DISTINCT edition_date) FROM people_editions)) AS edition_date
    FROM people_editions
    WHERE region IS NOT NULL
    GROUP BY region
),
changes AS (
    SELECT region, edition_date, min(person) AS regional_manager
    FROM grid LEFT JOIN people_editions USING (region, edition_date)
    GROUP BY region, edition_date
    QUALIFY min(person) IS DISTINCT FROM lag(min(person)) OVER (PARTITION BY region ORDER BY edition_date)
),
terms AS (
    SELECT region, edition_date AS valid_from,
        lead(edition_date) OVER (PARTITION BY region ORDER BY edition_date) AS valid_to, regional_manager
    FROM changes
)
SELECT
    t.*,
    count(row_id) AS n_lines,
    count(DISTINCT order_id) AS total_orders,
    coalesce(round(sum(exact_sales), 2), 0)::DOUBLE AS total_sales,
    coalesce(round(sum(exact_profit), 2), 0)::DOUBLE AS total_profit
FROM terms t
LEFT JOIN typed_lines l ON l.region = t.region
    AND order_date >= valid_from AND order_date < coalesce(valid_to, DATE 'infinity')
WHERE regional_manager IS NOT NULL
GROUP BY ALL
