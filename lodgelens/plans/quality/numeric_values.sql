-- Every non-null value of the ten numeric columns, with the column's place among them.
SELECT row_id, column_name, value, list_position([
           'price', 'accommodates', 'bathrooms', 'bedrooms', 'beds', 'number_of_reviews',
           'host_response_rate', 'review_scores_rating', 'latitude', 'longitude'
       ], column_name) AS column_no
FROM {{typed_listings}}
UNPIVOT (value FOR column_name IN (
    price, accommodates, bathrooms, bedrooms, beds, number_of_reviews,
    host_response_rate, review_scores_rating, latitude, longitude
))
