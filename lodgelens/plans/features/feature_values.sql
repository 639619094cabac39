-- Every non-null value of the 17 numeric features, with the feature's place among them.
SELECT row_id, review_scores_rating, rating_category, feature, value, list_position([
           'accommodates', 'bathrooms', 'host_response_rate', 'latitude', 'longitude', 'bedrooms', 'price',
           'has_response_rate', 'amenity_count', 'price_per_bed', 'price_per_guest', 'is_entire_home',
           'listing_density', 'price_relative_to_room_type', 'price_relative_to_city', 'log_price',
           'log_number_of_reviews'
       ], feature) AS feature_position
FROM {{build_features}}
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (
    row_id, id, property_type, room_type, amenities, city, host_identity_verified, neighbourhood,
    review_scores_rating, rating_category
))))
