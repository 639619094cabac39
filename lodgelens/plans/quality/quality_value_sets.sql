-- Trimmed values that their column does not allow.
WITH allowed(column_name, choices) AS (
    VALUES ('room_type', ['Entire home/apt', 'Private room', 'Shared room']),
           ('city', ['New York', 'Los Angeles', 'San Francisco', 'Washington DC', 'Chicago', 'Boston']),
           ('host_identity_verified', ['True', 'False']),
           ('property_type', ['Apartment', 'House', 'Condo', 'Townhouse', 'Loft', 'Guesthouse', 'Hotel',
                              'Shared Room', 'Unique Stay'])
), trimmed AS (
    SELECT column_name, regexp_replace(written, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS value
    FROM listings UNPIVOT (written FOR column_name IN (room_type, city, host_identity_verified, property_type))
), judged AS (
    SELECT column_name, value, NOT list_contains(choices, value) AS offends
    FROM allowed LEFT JOIN trimmed USING (column_name)
)
SELECT column_name, count(value) AS checked, count(*) FILTER (offends) AS violations,
       coalesce(100 * violations / nullif(checked, 0), 0) AS violation_pct,
       coalesce(list_sort(list(DISTINCT value) FILTER (offends))[:10], []) AS examples,
       CASE WHEN round(violation_pct, 3) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM judged
GROUP BY column_name
