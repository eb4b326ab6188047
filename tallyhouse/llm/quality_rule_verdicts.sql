-- Counts within each text, the lines that its source repeats too often, and whether it is kept.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        count(*) OVER (PARTITION BY source) AS source_size
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated_runs AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM repeated_runs, range(3) AS shifts(shift) GROUP BY doc_id
), split AS (
    SELECT doc_id, source, source_size, unnest(string_split(body, chr(10))) AS line FROM texts
), counted AS (
    SELECT *, regexp_replace(lower(line), '[^\pL\pM]+', '', 'g') AS letters,
        letters <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY source, letters)
            > greatest(3, least(200, 0.01 * source_size)) AS removed,
        regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
    FROM split
), by_line AS (
    SELECT doc_id,
        count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines,
        coalesce(length(string_agg(line, chr(10)) FILTER (NOT removed)), 0) AS n_kept_chars
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_kept_chars >= 100 AND 2 * n_kept_chars >= length(body) AS kept,
    n_removed_lines, n_kept_chars
FROM texts JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
