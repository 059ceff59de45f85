-- Each document's log10 probability under add-one token counts. The empty token stands for a text's end.
WITH tokens AS (
    SELECT
        doc_id,
        list_reduce(
            list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda crc, code: list_reduce(
                range(8), lambda state, step: xor(state >> 1, (state & 1) * 3988292384), xor(crc, code)
            ),
            4294967295
        ).xor(4294967295) % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(uses)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
