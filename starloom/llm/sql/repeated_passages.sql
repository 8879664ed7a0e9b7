WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), windows AS (
    SELECT *, if(place + 34 <= n, string_agg(word, ' ') OVER next_35, NULL) AS passage
    FROM placed
    WINDOW next_35 AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER last_35 AS removed
    FROM starts
    WINDOW last_35 AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
