WITH header_fields AS (
    SELECT feed, file_name, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS raw_name
    FROM csv_line_fields
    WHERE line_no = 1
)
SELECT
    *,
    translate(lower(raw_name), ' -', '__') AS clean_name,
    count(*) OVER (PARTITION BY feed, file_name, clean_name) > 1 AS collides
FROM header_fields
