WITH cells AS (
    SELECT row_id, column_name,
        CASE WHEN trim(raw_value, ' ') <> '' THEN raw_value END AS value,
        CASE WHEN column_name LIKE '%category' THEN product_id ELSE postal_code END AS shared
    FROM raw_orders UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (country, state, city, region, category, sub_category))
),
counted AS (
    SELECT column_name, shared, value, count(*) AS n
    FROM cells WHERE value IS NOT NULL AND trim(shared, ' ') <> '' GROUP BY ALL
),
usual AS (
    SELECT column_name, shared, first(value ORDER BY n DESC, value) AS filled_value,
        max(n) AS agreeing, sum(n)::BIGINT AS evidence
    FROM counted GROUP BY ALL
)
SELECT row_id, column_name, filled_value,
    coalesce(agreeing, 0) AS agreeing_lines, coalesce(evidence, 0) AS evidence_lines
FROM cells LEFT JOIN usual USING (column_name, shared)
WHERE value IS NULL
