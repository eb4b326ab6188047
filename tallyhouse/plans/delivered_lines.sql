-- The typed lines of the archived files as they stand after each delivery.
WITH parsed AS (
    SELECT o.* EXCLUDE (file_name), run_no::INTEGER AS run_no,
        [
            CASE WHEN regexp_full_match(x, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *') AND x NOT LIKE '%/0000%'
                THEN try_strptime(trim(x, ' '), '%m/%d/%Y')::DATE END
            FOR x IN [order_date, ship_date]
        ] AS dates,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN try_cast(x AS DECIMAL(38, 12)) END
            FOR x IN [sales, profit, discount]
        ] AS numbers,
        [CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *') THEN x END FOR x IN [row_id, quantity]] AS counts
    FROM bronze_orders o
    JOIN delivered_files f ON f.feed = 'orders' AND f.file_name = o.file_name
    JOIN range(1, 4) runs(run_no) ON delivery <= run_no
)
SELECT
    * EXCLUDE (dates, numbers, counts) REPLACE (
        dates[1] AS order_date, dates[2] AS ship_date,
        numbers[1] AS sales, numbers[2] AS profit, numbers[3] AS discount,
        try_cast(counts[1] AS BIGINT) AS row_id, try_cast(counts[2] AS INTEGER) AS quantity
    ),
    EXISTS (
        SELECT 1 FROM bronze_returns r JOIN delivered_files USING (file_name)
        WHERE feed = 'returns' AND delivery <= run_no AND r.order_id = l.order_id AND lower(returned) = 'yes'
    ) AS is_returned,
    (
        SELECT min(person) FROM bronze_people p JOIN delivered_files USING (file_name)
        WHERE feed = 'people' AND delivery <= run_no AND p.region = l.region
    ) AS regional_manager
FROM parsed l
