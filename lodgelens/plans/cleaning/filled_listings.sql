-- The listings after every fill and drop, but before capping.
WITH kept AS (
    SELECT * FROM {{normalised_listings}}
    WHERE price IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL
), usual AS (
    SELECT room_type FROM kept WHERE room_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), typed AS (
    SELECT * REPLACE (coalesce(room_type, (SELECT * FROM usual), 'Unknown') AS room_type) FROM kept
), group_filled AS (
    SELECT * REPLACE (
        coalesce(accommodates, median(accommodates) OVER same_type) AS accommodates,
        coalesce(bathrooms, median(bathrooms) OVER same_type) AS bathrooms,
        coalesce(bedrooms, median(bedrooms) OVER same_type) AS bedrooms,
        coalesce(beds, median(beds) OVER same_type) AS beds
    )
    FROM typed
    WINDOW same_type AS (PARTITION BY room_type)
), filled AS (
    SELECT * REPLACE (
        coalesce(accommodates, median(accommodates) OVER ()) AS accommodates,
        coalesce(bathrooms, median(bathrooms) OVER ()) AS bathrooms,
        coalesce(bedrooms, median(bedrooms) OVER ()) AS bedrooms,
        coalesce(beds, median(beds) OVER ()) AS beds,
        coalesce(host_response_rate, median(host_response_rate) OVER ()) AS host_response_rate,
        coalesce(neighbourhood, 'Unknown') AS neighbourhood
    ), (group_filled.host_response_rate IS NOT NULL)::INTEGER AS has_response_rate
    FROM group_filled
)
SELECT * FROM filled
WHERE review_scores_rating IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
