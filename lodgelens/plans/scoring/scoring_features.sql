-- The model's features for each distinct request, with fallbacks for unseen places and room types.
WITH known AS (
    SELECT neighbourhood, city, room_type, round(exp(if(isnan(log_price), NULL, log_price)) - 1, 2) AS price
    FROM (SELECT * FROM train_examples UNION ALL SELECT * FROM test_examples)
), by_type AS (
    SELECT room_type, median(price) AS centre, coalesce(nullif(stddev_samp(price), 0), 1) AS spread
    FROM known WHERE price IS NOT NULL GROUP BY room_type
), overall AS (
    SELECT median(price) AS centre, coalesce(nullif(stddev_samp(price), 0), 1) AS spread FROM known
)
SELECT request_id, property_type, room_type, accommodates::DOUBLE AS accommodates,
       bathrooms::DOUBLE AS bathrooms, city, host_response_rate::DOUBLE AS host_response_rate, neighbourhood,
       bedrooms::DOUBLE AS bedrooms, amenity_count,
       CASE WHEN bedrooms > 0 THEN price / bedrooms ELSE price END AS price_per_bed,
       coalesce(in_neighbourhood, in_city, 1) AS listing_density,
       (price - coalesce(centre, (SELECT centre FROM overall))) / coalesce(spread, (SELECT spread FROM overall))
           AS price_relative_to_room_type,
       CASE WHEN price > -1 THEN ln(1 + price) END AS log_price,
       CASE WHEN number_of_reviews > -1 THEN ln(1 + number_of_reviews) END AS log_number_of_reviews
FROM (SELECT DISTINCT * REPLACE (if(isnan(price), NULL, price) AS price) FROM score_requests)
LEFT JOIN (SELECT neighbourhood, count(*) AS in_neighbourhood FROM known GROUP BY 1) USING (neighbourhood)
LEFT JOIN (SELECT city, count(*) AS in_city FROM known GROUP BY 1) USING (city)
LEFT JOIN by_type USING (room_type)
