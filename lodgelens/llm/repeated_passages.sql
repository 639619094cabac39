-- What is left of each document without the words of every 50-word window that an earlier document holds.
WITH texts AS MATERIALIZED (
    SELECT doc_id, words FROM {{document_words}}
), places AS MATERIALIZED (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place AS first,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
               AS passage
    FROM places QUALIFY place + 50 <= length
), repeated AS (
    SELECT doc_id, first FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS body
    FROM places
    ANTI JOIN (SELECT doc_id, unnest(range(first, first + 50)) AS place FROM repeated) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(body, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
