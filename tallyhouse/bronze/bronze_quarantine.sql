SELECT feed, file_name, line_text, outcome AS reason
FROM csv_line_outcomes
WHERE outcome IN ('bad_header', 'malformed')
