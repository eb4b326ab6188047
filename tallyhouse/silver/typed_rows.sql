-- Order lines and changes to them, with dates and numbers typed; `raw` keeps the text.
WITH both_feeds AS (
    SELECT 'line' AS kind, * FROM raw_orders
    UNION ALL BY NAME
    SELECT 'change' AS kind, * FROM order_changes
),
parsed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(x, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *') AND x NOT LIKE '%/0000%'
                THEN try_strptime(trim(x, ' '), '%m/%d/%Y')::DATE END
            FOR x IN [order_date, ship_date]
        ] AS dates,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN trim(x, ' ') END
            FOR x IN [sales, discount, profit]
        ] AS numbers
    FROM both_feeds
)
SELECT
    * EXCLUDE (dates, numbers) REPLACE (
        dates[1] AS order_date,
        dates[2] AS ship_date,
        numbers[1]::DOUBLE AS sales,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *')
            THEN try_cast(quantity AS INTEGER) END AS quantity,
        numbers[2]::DOUBLE AS discount,
        numbers[3]::DOUBLE AS profit
    ),
    try_cast(numbers[1] AS DECIMAL(38, 12)) AS exact_sales,
    try_cast(numbers[2] AS DECIMAL(38, 12)) AS exact_discount,
    try_cast(numbers[3] AS DECIMAL(38, 12)) AS exact_profit,
    parsed AS raw
FROM parsed
