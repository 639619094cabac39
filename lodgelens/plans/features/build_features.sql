-- The featured table. Group statistics cover the low-rated listings, which are then left out.
SELECT cleaned.* EXCLUDE (beds, number_of_reviews, rating_category), amenity_count,
       CASE WHEN beds > 0 THEN price / beds ELSE price END AS price_per_bed,
       CASE WHEN accommodates > 0 THEN price / accommodates ELSE price END AS price_per_guest,
       (room_type = 'Entire home/apt')::INTEGER AS is_entire_home,
       count(*) OVER (PARTITION BY neighbourhood) AS listing_density,
       (price - median(price) OVER by_type) / coalesce(nullif(stddev_samp(price) OVER by_type, 0), 1)
           AS price_relative_to_room_type,
       (price - median(price) OVER by_city) / coalesce(nullif(stddev_samp(price) OVER by_city, 0), 1)
           AS price_relative_to_city,
       ln(1 + price) AS log_price,
       CASE WHEN number_of_reviews > -1 THEN ln(1 + number_of_reviews) END AS log_number_of_reviews,
       rating_category
FROM {{classed_clean_listings}} AS cleaned JOIN {{amenity_counts}} USING (row_id)
WINDOW by_type AS (PARTITION BY room_type), by_city AS (PARTITION BY city)
QUALIFY rating_category IS DISTINCT FROM 'Low Rating'
