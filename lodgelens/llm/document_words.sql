-- The words of each document, as written and with A to Z lower-cased.
SELECT doc_id, body, lowered,
       regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
       regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS lower_words
FROM (
    SELECT doc_id, coalesce(text, '') AS body,
           translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)
