-- The table held_out_ids names the documents that are not learned from.
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row, doc_id, held_out, unnest(regexp_extract_all(body, '[^\x20\x09-\x0D]+') || ['']) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS words FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (train_tokens + 0.1 * (words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, train_tokens
