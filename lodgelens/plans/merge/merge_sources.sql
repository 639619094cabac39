-- Both sources in one layout and common units, stacked.
SELECT id, property_type, room_type, amenities,
       if(isnan(accommodates), NULL, accommodates) AS accommodates,
       if(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
       city, host_identity_verified, host_response_rate,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude,
       neighbourhood,
       if(isnan(number_of_reviews), NULL, number_of_reviews) AS number_of_reviews,
       if(isnan(review_scores_rating), NULL, review_scores_rating / 20) AS review_scores_rating,
       if(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
       if(isnan(beds), NULL, beds) AS beds,
       if(isnan(log_price), NULL, exp(log_price)) AS price
FROM bulk_listings
UNION ALL
SELECT * FROM {{stream_merge_scraped}}
