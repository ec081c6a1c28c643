-- Each text's log10 probability by the word counts of the documents that are not `held_out`.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || [chr(10)]) AS token
    FROM documents
),
counted AS (
    SELECT *, count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS seen FROM tokens
),
totals AS (SELECT count(*) AS n, count(DISTINCT token) AS v FROM tokens WHERE NOT held_out)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known,
       n AS train_tokens, sum(log10((seen + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM counted, totals
GROUP BY doc_id, held_out, n
