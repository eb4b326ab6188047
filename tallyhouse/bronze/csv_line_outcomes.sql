-- Every archived line with its file's header names, and what becomes of the line.
WITH required(feed, columns) AS (
    VALUES
        ('orders', [
            'row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id',
            'customer_name', 'segment', 'country', 'city', 'state', 'postal_code', 'region',
            'product_id', 'category', 'sub_category', 'product_name', 'sales', 'quantity',
            'discount', 'profit'
        ]),
        ('returns', ['returned', 'order_id']),
        ('people', ['person', 'region'])
),
headers AS (
    SELECT feed, file_name, line_text, [translate(lower(x), ' -', '__') FOR x IN fields] AS names
    FROM csv_line_fields
    WHERE line_no = 1
),
checked AS (
    SELECT *, list_bool_and([len([n FOR n IN names IF n = c]) = 1 FOR c IN columns]) AS ok
    FROM headers JOIN required USING (feed)
)
SELECT
    feed, file_name, l.line_text, h.names, [nullif(x, '') FOR x IN l.fields] AS fields,
    coalesce(h.ok, false) AS header_ok,
    CASE
        WHEN l.line_no = 1 THEN 'header'
        WHEN trim(l.line_text, ' ') = '' OR l.line_text = h.line_text THEN 'skipped'
        WHEN NOT header_ok THEN 'bad_header'
        WHEN len(l.fields) = len(h.names) THEN 'loaded'
        ELSE 'malformed'
    END AS outcome
FROM csv_line_fields l LEFT JOIN checked h USING (feed, file_name)
