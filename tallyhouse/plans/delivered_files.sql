-- Each archived file with the number, from 1, of the delivery that it landed in.
SELECT feed, file_name,
    1 + (max(landed_at) >= '2024-02-01')::INTEGER + (max(landed_at) >= '2024-10-01')::INTEGER AS delivery
FROM (
    SELECT 'orders' AS feed, * FROM orders_csv
    UNION ALL SELECT 'returns', * FROM returns_csv
    UNION ALL SELECT 'people', * FROM people_csv
)
GROUP BY feed, file_name
