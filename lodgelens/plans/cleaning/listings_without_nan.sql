-- The listings, with NaN as null.
SELECT * REPLACE (
    if(isnan(accommodates), NULL, accommodates) AS accommodates,
    if(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(number_of_reviews), NULL, number_of_reviews) AS number_of_reviews,
    if(isnan(review_scores_rating), NULL, review_scores_rating) AS review_scores_rating,
    if(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
    if(isnan(beds), NULL, beds) AS beds,
    if(isnan(price), NULL, price) AS price
)
FROM listings
