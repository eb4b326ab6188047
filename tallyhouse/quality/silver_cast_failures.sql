WITH cells AS (
    SELECT
        unnest(['order_date', 'ship_date', 'sales', 'quantity', 'discount', 'profit']) AS column_name,
        unnest([raw.order_date, raw.ship_date, raw.sales, raw.quantity, raw.discount, raw.profit]) AS text,
        unnest([
            order_date IS NULL, ship_date IS NULL, sales IS NULL, quantity IS NULL,
            discount IS NULL, profit IS NULL
        ]) AS became_null
    FROM typed_lines
),
counted AS (
    SELECT *, became_null AND trim(text, ' ') <> '' AS unreadable,
        count(*) OVER (PARTITION BY column_name, text) AS n
    FROM cells
)
SELECT
    column_name,
    count(*) FILTER (text IS NULL OR trim(text, ' ') = '') AS missing_values,
    count(*) FILTER (NOT became_null) AS readable_values,
    count(*) FILTER (unreadable) AS unreadable_values,
    first(text ORDER BY n DESC, text) FILTER (unreadable) AS commonest_unreadable
FROM counted
GROUP BY column_name
