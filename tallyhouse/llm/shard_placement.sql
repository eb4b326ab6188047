-- The documents laid end to end by id; each is in the sixteenth of the line that holds its middle.
-- It needs a function crc32, which DuckDB must be given.
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size, crc32(coalesce(text, '')) AS text_crc32
    FROM documents
), cut AS (
    SELECT *,
        ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT doc_id, size, text_crc32, 'bytes' AS law, shard, row_number() OVER in_shard - 1 AS slot,
    NULL::INT AS grown_shard, (sum(size) OVER in_shard - size)::BIGINT AS byte_offset
FROM cut WINDOW in_shard AS (PARTITION BY shard ORDER BY doc_id)
