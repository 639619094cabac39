-- The listings with standard cities and room types, and verification as a boolean.
SELECT * EXCLUDE (wording) REPLACE (
    CASE WHEN wording ILIKE 'entire%' THEN 'Entire home/apt'
         WHEN wording ILIKE '%private%' OR wording ILIKE 'room' THEN 'Private room'
         WHEN wording ILIKE '%shared%' THEN 'Shared room'
         ELSE wording END AS room_type,
    coalesce(host_identity_verified NOT IN ('f', 'False', '0'), true) AS host_identity_verified
)
FROM (
    SELECT *, regexp_replace(room_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS wording
    FROM {{listings_by_proper_city}}
)
