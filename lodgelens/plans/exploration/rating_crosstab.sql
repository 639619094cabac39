-- The mix of rating classes within each value of four features.
SELECT feature, value_text, count(*) AS rated_rows,
       100 * avg((rating_category = 'Low Rating')::INTEGER) AS low_pct,
       100 * avg((rating_category = 'Medium Rating')::INTEGER) AS medium_pct,
       100 * avg((rating_category = 'High Rating')::INTEGER) AS high_pct,
       100 * avg((rating_category = 'Very High Rating')::INTEGER) AS very_high_pct
FROM {{classed_listings}} UNPIVOT (value_text FOR feature IN (property_type, room_type, city, neighbourhood))
WHERE rating_category IS NOT NULL
GROUP BY feature, value_text
