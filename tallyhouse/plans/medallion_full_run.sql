WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(order_date, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
            THEN try_strptime(trim(order_date, ' '), '%m/%d/%Y') END AS ordered_on,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN try_cast(x AS DECIMAL(38, 12)) END
            FOR x IN [sales, profit, discount]
        ] AS numbers
    FROM bronze_orders
),
lines AS (
    SELECT
        order_id, category, sub_category, region,
        (SELECT min(person) FROM bronze_people p WHERE p.region = o.region) AS regional_manager,
        year(ordered_on)::INTEGER AS order_year,
        month(ordered_on)::INTEGER AS order_month,
        numbers[1] AS sales, numbers[2] AS profit, numbers[3] AS discount,
        order_id IN (SELECT order_id FROM bronze_returns WHERE lower(returned) = 'yes') AS is_returned
    FROM parsed o
)
SELECT
    CASE WHEN grouping(category) = 0 THEN 'category' ELSE 'regional' END AS mart,
    category, sub_category, region, regional_manager, order_year, order_month,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    CASE WHEN mart = 'category' THEN sign(sum(discount))
        * (floor(abs(sum(discount)) * 2000 + count(discount))::HUGEINT // (2 * count(discount)))
        / 1000 END AS average_discount,
    count(DISTINCT order_id) AS total_orders,
    CASE WHEN mart = 'regional' THEN count(*) FILTER (is_returned) END AS returned_orders,
    CASE WHEN mart = 'regional' THEN count(DISTINCT order_id) FILTER (is_returned) END
        AS returned_orders_distinct
FROM lines
GROUP BY GROUPING SETS ((category, sub_category), (region, regional_manager, order_year, order_month))
