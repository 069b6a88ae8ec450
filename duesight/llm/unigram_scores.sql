-- Each document's log10 probability under add-one unigrams of the documents that are not held out.
-- A space, which no word can be, stands for the end token.
WITH tokens AS (
    SELECT doc_id, crc32(CAST(doc_id AS VARCHAR)) % 7 = 2 AS held_out, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) || [' '] AS all_tokens
    FROM documents
), occurrences AS (
    SELECT doc_id, held_out, unnest(all_tokens) AS token FROM tokens
), counts AS (
    SELECT token, count(*) AS c FROM occurrences WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT CAST(sum(c) AS BIGINT) FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM occurrences LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
