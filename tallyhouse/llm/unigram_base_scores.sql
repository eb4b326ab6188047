-- Every document's tokens and smoothed unigram score, from the counts of the training documents.
-- It needs a function crc32, which DuckDB must be given.
WITH every_token AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents
), learned AS (
    SELECT token, count(*) AS c FROM every_token WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM learned
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM every_token LEFT JOIN learned USING (token), totals
GROUP BY doc_id, held_out, n
