-- The typed listings with each city's spelling replaced by its proper name.
SELECT l.* REPLACE (coalesce(a.city, l.city) AS city)
FROM {{typed_listings}} AS l
LEFT JOIN city_aliases AS a ON l.city = a.spelling
