-- The listings normalised, filled, filtered and capped.
WITH capped AS (
    SELECT row_id, map(
        list(column_name), list(CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END)
    ) AS v
    FROM {{values_with_caps}}
    GROUP BY row_id
)
SELECT f.* REPLACE (
    v['price'] AS price, v['accommodates'] AS accommodates, v['bathrooms'] AS bathrooms,
    v['bedrooms'] AS bedrooms, v['beds'] AS beds, v['number_of_reviews'] AS number_of_reviews
)
FROM {{filled_listings}} AS f
JOIN capped USING (row_id)
