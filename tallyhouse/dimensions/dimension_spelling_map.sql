WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS n_lines
    FROM raw_orders UNPIVOT (
        raw_value FOR column_name IN (ship_mode, segment, country, state, city, region, category, sub_category)
    )
    WHERE trim(raw_value, ' ') <> ''
    GROUP BY ALL
)
SELECT
    column_name, raw_value,
    first_value(raw_value) OVER (
        PARTITION BY column_name, lower(regexp_replace(trim(raw_value, ' '), ' +', ' ', 'g'))
        ORDER BY n_lines DESC, raw_value
    ) AS standard_value,
    n_lines
FROM spellings
