-- The measurements on which the base quality policy rests, and its verdict.
WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS spelled
    FROM numbered
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    FROM windows WHERE spelled IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    (len(lines) - list_unique(lines))::BIGINT AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
