-- The words of each document that lie in a run of 13 words of a benchmark item, or in a whole
-- shorter item, and the items that those runs come from.
WITH both_sides AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS number
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), placed AS (
    SELECT is_item, id, number, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM both_sides
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM placed
), item_runs AS (
    SELECT id AS item_id, next_words AS run FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 13)
), document_runs AS (
    SELECT id, place, next_words[1:size] AS run
    FROM ahead, (SELECT DISTINCT len(run) AS size FROM item_runs) WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
    FROM document_runs JOIN item_runs USING (run)
), found AS (
    SELECT id, count(DISTINCT hit) AS hits, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS names
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(names, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM both_sides LEFT JOIN found USING (id) WHERE NOT is_item
