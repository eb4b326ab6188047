-- Every archived line with its unquoted fields; these are null if its quoting is broken.
WITH archived AS (
    SELECT 'orders' AS feed, * FROM orders_csv
    UNION ALL SELECT 'returns', * FROM returns_csv
    UNION ALL SELECT 'people', * FROM people_csv
)
SELECT
    feed, file_name, line_no, line_text,
    CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS bare,
    CASE WHEN bare <> '' AND regexp_full_match(bare || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
        CASE WHEN starts_with(x, '"') THEN replace(x[2:-3], '""', '"') ELSE x[:-2] END
        FOR x IN regexp_extract_all(bare || ',', '("([^"]|"")*"|[^",][^,]*|),')
    ] END AS fields
FROM archived
