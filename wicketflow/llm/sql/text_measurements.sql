-- The measurements by which a document fails regardless of the rules' votes.
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, first
    FROM (SELECT doc_id, words, unnest(generate_series(1, len(words) - 7)) AS first FROM worded)
    QUALIFY count(DISTINCT first) OVER (PARTITION BY doc_id, words[first:first + 7]) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT first + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
