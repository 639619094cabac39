-- The cleaned listings with their rating class.
SELECT cleaned.*, rating_category
FROM {{clean_listings}} AS cleaned
JOIN {{classed_listings}} USING (row_id)
