SELECT
    file_name,
    fields[list_position(names, 'person')] AS person,
    fields[list_position(names, 'region')] AS region
FROM csv_line_outcomes
WHERE feed = 'people' AND outcome = 'loaded'
