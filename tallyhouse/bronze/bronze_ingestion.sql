SELECT
    feed, file_name, header_ok,
    count(*) FILTER (outcome = 'loaded') AS loaded_rows,
    count(*) FILTER (outcome IN ('bad_header', 'malformed')) AS rejected_rows,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines
FROM csv_line_outcomes
GROUP BY ALL
