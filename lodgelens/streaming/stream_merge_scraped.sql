-- The scraped records in the merged layout.
SELECT try_cast(regexp_extract(listing_url, '/rooms/([0-9]+)', 1) AS BIGINT) AS id,
       property_type, room_type, amenities,
       if(isnan(guests), NULL, guests) AS accommodates,
       if(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
       city,
       if(host_identity_verified, 'True', 'False') AS host_identity_verified,
       if(isnan(host_response_rate), NULL, host_response_rate::VARCHAR) AS host_response_rate,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude,
       neighbourhood,
       if(isnan(review_count), NULL, review_count) AS number_of_reviews,
       if(isnan(rating), NULL, rating) AS review_scores_rating,
       if(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
       if(isnan(beds), NULL, beds) AS beds,
       if(isnan(price_per_night), NULL, price_per_night) AS price
FROM scraped_listings
