-- The places where the words of the three base phrases stand one after the other.
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {{document_words}}
), places AS (
    SELECT doc_id, place,
           CASE WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
                WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
                WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM (
        SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS three,
               lead(word, 3) OVER own AS fourth
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    )
), found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS names
    FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(names, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
